-- Non-NULL facility state values that are not exactly two ASCII letters, with counts.
SELECT state AS state_value, count(*) AS n
FROM facility_sheet
WHERE state IS NOT NULL AND NOT regexp_full_match(state, '[A-Za-z]{2}')
GROUP BY state
