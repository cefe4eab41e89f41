-- Negative values in retail-price and exposure fact measures.
WITH r_pages AS (
  SELECT page_id, request_id, fetched_at, body FROM retail_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
), r_parsed AS (
  SELECT page_id, request_id, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.response.data') END AS data
  FROM r_pages
), r_recs AS (
  SELECT page_id, request_id, fetched_at, pos AS record_pos, json_extract(data, '$[' || pos || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM r_parsed WHERE json_type(data) = 'ARRAY')
), r_fields AS (
  SELECT page_id, fetched_at, record_pos,
         json_extract_string(r, '$.period') AS period, json_extract_string(r, '$.stateid') AS stateid,
         json_extract_string(r, '$.sectorid') AS sectorid,
         json_extract_string(r, '$.customers') AS customers, json_extract_string(r, '$.price') AS price,
         json_extract_string(r, '$.revenue') AS revenue, json_extract_string(r, '$.sales') AS sales
  FROM r_recs
), r_raw AS (
  SELECT * FROM r_fields WHERE period BETWEEN '2022-01' AND '2025-06'
  QUALIFY row_number() OVER (PARTITION BY period, stateid, sectorid ORDER BY fetched_at DESC, page_id DESC, record_pos DESC) = 1
), r_keyed AS (
  SELECT upper(trim(stateid)) AS state_code,
         CAST(try_strptime(trim(period) || '-01', '%Y-%m-%d') AS DATE) AS month_date,
         upper(trim(sectorid)) AS sector_code,
         CASE WHEN regexp_full_match(regexp_replace(customers, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(customers, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS customers,
         CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(price, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS price_cents_kwh,
         CASE WHEN regexp_full_match(regexp_replace(revenue, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(revenue, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS revenue_musd,
         CASE WHEN regexp_full_match(regexp_replace(sales, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(sales, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS sales_mkwh,
         fetched_at, page_id, record_pos
  FROM r_raw
  WHERE regexp_full_match(trim(stateid), '[A-Za-z]{2}') AND regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}')
    AND nullif(trim(sectorid), '') IS NOT NULL
),
retail AS (
SELECT state_code, month_date, sector_code, customers, price_cents_kwh, revenue_musd, sales_mkwh
FROM r_keyed WHERE month_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code, month_date, sector_code ORDER BY fetched_at DESC, page_id DESC, record_pos DESC) = 1
),
f_last AS (
  SELECT * FROM facility_sheet
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY source_file DESC, line_no DESC) = 1
), f_s AS (
  SELECT *,
    regexp_replace(lat, '[,\s]', '', 'g') AS lat_s,
    regexp_replace(long, '[,\s]', '', 'g') AS long_s,
    regexp_replace(mw_high, '[,\s]', '', 'g') AS mw_s,
    regexp_replace(facility_size_sq_ft, '[,\s]', '', 'g') AS sqft_s,
    regexp_replace(sizerank_numeric, '[,\s]', '', 'g') AS rank_s
  FROM f_last
), f_raw AS (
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
FROM f_s
), f_ops AS (
  SELECT nullif(trim(facility_id), '') AS facility_id, nullif(trim(name), '') AS name,
         upper(trim(state)) AS state_code, nullif(trim(county), '') AS county, nullif(trim(city), '') AS city,
         nullif(trim(status), '') AS status, nullif(trim(sizerank), '') AS sizerank, sizerank_numeric,
         lat, long, facility_size_sqft, mw_high, source_file, line_no
  FROM f_raw
  WHERE lower(trim(status)) = 'operating' AND regexp_full_match(trim(state), '[A-Za-z]{2}')
    AND nullif(trim(facility_id), '') IS NOT NULL AND mw_high IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nullif(trim(facility_id), '') ORDER BY source_file DESC, line_no DESC) = 1
),
exposure AS (
SELECT state_code, CAST(count(*) AS INTEGER) AS dc_count, sum(coalesce(mw_high, 0)) AS total_mw,
       sum(facility_size_sqft) AS total_sqft, avg(mw_high) AS avg_mw,
       sum(coalesce(mw_high, 0)) / nullif(sum(facility_size_sqft), 0) * 100000 AS mw_per_100k_sqft
FROM f_ops GROUP BY state_code
),
negs AS (
  SELECT 'fact_retail_price.customers' AS subject, count(*) FILTER (WHERE customers < 0) AS v FROM retail
  UNION ALL SELECT 'fact_retail_price.price_cents_kwh', count(*) FILTER (WHERE price_cents_kwh < 0) FROM retail
  UNION ALL SELECT 'fact_retail_price.revenue_musd', count(*) FILTER (WHERE revenue_musd < 0) FROM retail
  UNION ALL SELECT 'fact_retail_price.sales_mkwh', count(*) FILTER (WHERE sales_mkwh < 0) FROM retail
  UNION ALL SELECT 'fact_dc_state.dc_count', count(*) FILTER (WHERE dc_count < 0) FROM exposure
  UNION ALL SELECT 'fact_dc_state.total_mw', count(*) FILTER (WHERE total_mw < 0) FROM exposure
  UNION ALL SELECT 'fact_dc_state.total_sqft', count(*) FILTER (WHERE total_sqft < 0) FROM exposure
)
SELECT 'nonnegative' AS "check", subject, CAST(v AS DOUBLE) AS value, '0' AS threshold, v = 0 AS passed FROM negs
