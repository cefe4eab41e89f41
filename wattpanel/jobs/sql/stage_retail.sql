-- Staged retail: records of parsed status-200 pages (copies once), 2022-01..2025-06,
-- last delivery per source key, valid keys, last fetched record per staged key.
WITH pages AS (
  SELECT page_id, request_id, fetched_at, body FROM retail_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
), parsed AS (
  SELECT page_id, request_id, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.response.data') END AS data
  FROM pages
), recs AS (
  SELECT page_id, request_id, fetched_at, pos AS record_pos, json_extract(data, '$[' || pos || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM parsed WHERE json_type(data) = 'ARRAY')
), fields AS (
  SELECT page_id, fetched_at, record_pos,
         json_extract_string(r, '$.period') AS period, json_extract_string(r, '$.stateid') AS stateid,
         json_extract_string(r, '$.sectorid') AS sectorid,
         json_extract_string(r, '$.customers') AS customers, json_extract_string(r, '$.price') AS price,
         json_extract_string(r, '$.revenue') AS revenue, json_extract_string(r, '$.sales') AS sales
  FROM recs
), raw AS (
  SELECT * FROM fields WHERE period BETWEEN '2022-01' AND '2025-06'
  QUALIFY row_number() OVER (PARTITION BY period, stateid, sectorid ORDER BY fetched_at DESC, page_id DESC, record_pos DESC) = 1
), keyed AS (
  SELECT upper(trim(stateid)) AS state_code,
         CAST(try_strptime(trim(period) || '-01', '%Y-%m-%d') AS DATE) AS month_date,
         upper(trim(sectorid)) AS sector_code,
         CASE WHEN regexp_full_match(regexp_replace(customers, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(customers, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS customers,
         CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(price, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS price_cents_kwh,
         CASE WHEN regexp_full_match(regexp_replace(revenue, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(revenue, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS revenue_musd,
         CASE WHEN regexp_full_match(regexp_replace(sales, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(sales, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS sales_mkwh,
         fetched_at, page_id, record_pos
  FROM raw
  WHERE regexp_full_match(trim(stateid), '[A-Za-z]{2}') AND regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}')
    AND nullif(trim(sectorid), '') IS NOT NULL
)
SELECT state_code, month_date, sector_code, customers, price_cents_kwh, revenue_musd, sales_mkwh
FROM keyed WHERE month_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code, month_date, sector_code ORDER BY fetched_at DESC, page_id DESC, record_pos DESC) = 1
