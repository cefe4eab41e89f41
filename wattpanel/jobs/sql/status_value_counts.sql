-- The ten most frequent raw status values, NULL included, ties by value with NULL first.
SELECT CAST(row_number() OVER (ORDER BY n DESC, status ASC NULLS FIRST) AS INTEGER) AS rank, status, n
FROM (SELECT status, count(*) AS n FROM facility_sheet GROUP BY status)
ORDER BY n DESC, status ASC NULLS FIRST
LIMIT 10
