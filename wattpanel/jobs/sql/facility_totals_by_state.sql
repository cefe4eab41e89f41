-- Raw facilities and missing capacity per state value as stored.
WITH last AS (
  SELECT * FROM facility_sheet
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY source_file DESC, line_no DESC) = 1
), s AS (
  SELECT *,
    regexp_replace(lat, '[,\s]', '', 'g') AS lat_s,
    regexp_replace(long, '[,\s]', '', 'g') AS long_s,
    regexp_replace(mw_high, '[,\s]', '', 'g') AS mw_s,
    regexp_replace(facility_size_sq_ft, '[,\s]', '', 'g') AS sqft_s,
    regexp_replace(sizerank_numeric, '[,\s]', '', 'g') AS rank_s
  FROM last
), raw AS (
SELECT nullif(facility_id, '') AS facility_id, nullif(name, '') AS name, nullif(state, '') AS state,
       nullif(county, '') AS county, nullif(city, '') AS city, nullif(status, '') AS status,
       nullif(status_detail, '') AS status_detail, nullif(size_rank, '') AS sizerank,
       CAST(CASE WHEN regexp_full_match(rank_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN round_even(CAST(rank_s AS DOUBLE), 0) END AS INTEGER) AS sizerank_numeric,
       CASE WHEN regexp_full_match(lat_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(lat_s AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(long_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(long_s AS DOUBLE) END AS long,
       CASE WHEN regexp_full_match(mw_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(mw_s AS DOUBLE) END AS mw_high,
       CASE WHEN regexp_full_match(sqft_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sqft_s AS DOUBLE) END AS facility_size_sqft,
       nullif(property_size_acres, '') AS property_size_acres, nullif(purpose, '') AS purpose,
       nullif(operator, '') AS operator, 'facility_sheet' AS source_name, source_file AS source_ref,
       sha256(concat_ws('|',
         coalesce(regexp_replace(facility_id, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(county, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(city, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(lat, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(long, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(mw_high, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(size_rank, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(facility_size_sq_ft, '^\s+|\s+$', '', 'g'), ''))) AS source_row_hash
, source_file, line_no
FROM s
)
SELECT state, count(*) AS n_facilities, count(*) FILTER (WHERE mw_high IS NULL) AS n_mw_missing,
       sum(coalesce(mw_high, 0)) AS total_mw
FROM raw GROUP BY state
ORDER BY total_mw DESC, state ASC NULLS LAST
