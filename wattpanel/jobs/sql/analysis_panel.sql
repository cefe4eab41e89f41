-- Analysis panel: residential retail rows with exposure (NULL without facilities) and
-- generation controls (NULL if absent); every such state and month is in the dimensions.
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
c_ok AS (SELECT page_id, fetched_at FROM ops_pages WHERE http_status = 200),
c_raw AS (
  SELECT r.*, c_ok.fetched_at FROM ops_records r JOIN c_ok USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY period, location, sectorid, fueltypeid
                             ORDER BY c_ok.fetched_at DESC, r.page_id DESC, r.row_no DESC) = 1
), c_keyed AS (
  SELECT upper(trim(location)) AS state_code,
         CAST(try_strptime(trim(period) || '-01', '%Y-%m-%d') AS DATE) AS month_date,
         nullif(trim(sectorid), '') AS ops_sector_id,
         trim(fueltypeid) AS fuel_code,
         nullif(trim(fuel_type_description), '') AS fuel_name,
         CASE WHEN regexp_full_match(regexp_replace(generation, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(generation, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS generation_thousand_mwh,
         CASE WHEN regexp_full_match(regexp_replace(cost, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(cost, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS cost,
         nullif(trim(cost_units), '') AS cost_units,
         CASE WHEN regexp_full_match(regexp_replace(consumption_for_eg_btu, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(consumption_for_eg_btu, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS consumption_for_eg_btu,
         CASE WHEN regexp_full_match(regexp_replace(total_consumption_btu, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(total_consumption_btu, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS total_consumption_btu,
         fetched_at, page_id, row_no
  FROM c_raw
  WHERE regexp_full_match(trim(location), '[A-Za-z]{2}')
    AND regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}')
    AND nullif(trim(fueltypeid), '') IS NOT NULL
), c_staged AS (
SELECT state_code, month_date, ops_sector_id, fuel_code, fuel_name, generation_thousand_mwh, cost, cost_units,
       consumption_for_eg_btu, total_consumption_btu
FROM c_keyed
WHERE month_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code, month_date, ops_sector_id, fuel_code
                           ORDER BY fetched_at DESC, page_id DESC, row_no DESC) = 1
), c_rows AS (
  SELECT state_code, month_date, fuel_code, cost,
         greatest(coalesce(generation_thousand_mwh, 0), 0) * 1000.0 AS generation_mwh,
         CASE
           WHEN upper(fuel_code) = 'ALL' OR coalesce(lower(fuel_name), '') LIKE 'all fuels%' THEN 'total'
           WHEN coalesce(lower(fuel_name), '') LIKE '%coal%' THEN 'coal'
           WHEN coalesce(lower(fuel_name), '') LIKE '%natural gas%' THEN 'gas'
           WHEN coalesce(lower(fuel_name), '') LIKE '%nuclear%' THEN 'nuclear'
           WHEN coalesce(lower(fuel_name), '') LIKE '%renewable%' OR coalesce(lower(fuel_name), '') LIKE '%wind%'
             OR coalesce(lower(fuel_name), '') LIKE '%solar%' OR coalesce(lower(fuel_name), '') LIKE '%hydro%'
             OR coalesce(lower(fuel_name), '') LIKE '%geothermal%' OR coalesce(lower(fuel_name), '') LIKE '%biomass%' THEN 'renew'
           ELSE 'other'
         END AS fuel_group
  FROM c_staged WHERE ops_sector_id = '1'
), c_best AS (
  SELECT * FROM c_rows WHERE fuel_group <> 'other'
  QUALIFY row_number() OVER (PARTITION BY state_code, month_date, fuel_group
                             ORDER BY generation_mwh DESC NULLS LAST, cost DESC NULLS LAST) = 1
), c_wide AS (
  SELECT state_code, month_date,
         max(generation_mwh) FILTER (WHERE fuel_group = 'total') AS reported_total,
         max(generation_mwh) FILTER (WHERE fuel_group = 'coal') AS generation_mwh_coal,
         max(generation_mwh) FILTER (WHERE fuel_group = 'gas') AS generation_mwh_gas,
         max(generation_mwh) FILTER (WHERE fuel_group = 'nuclear') AS generation_mwh_nuclear,
         max(generation_mwh) FILTER (WHERE fuel_group = 'renew') AS generation_mwh_renew,
         max(cost) FILTER (WHERE fuel_group = 'coal') AS cost_coal,
         max(cost) FILTER (WHERE fuel_group = 'gas') AS cost_gas
  FROM c_best GROUP BY state_code, month_date
), c_mix AS (
  SELECT *, greatest(coalesce(reported_total, 0),
                     coalesce(generation_mwh_coal, 0) + coalesce(generation_mwh_gas, 0)
                     + coalesce(generation_mwh_nuclear, 0) + coalesce(generation_mwh_renew, 0)) AS generation_mwh_total
  FROM c_wide
), c_stats AS (
  SELECT avg(cost_coal) AS m_coal, stddev_pop(cost_coal) AS s_coal, avg(cost_gas) AS m_gas, stddev_pop(cost_gas) AS s_gas FROM c_mix
), c_z AS (
  SELECT c_mix.*,
         CASE WHEN s_coal > 0 THEN (cost_coal - m_coal) / s_coal END AS z_cost_coal,
         CASE WHEN s_gas > 0 THEN (cost_gas - m_gas) / s_gas END AS z_cost_gas,
         CASE WHEN generation_mwh_total <> 0 THEN least(1, greatest(0, coalesce(generation_mwh_coal / generation_mwh_total, 0))) END AS share_coal,
         CASE WHEN generation_mwh_total <> 0 THEN least(1, greatest(0, coalesce(generation_mwh_gas / generation_mwh_total, 0))) END AS share_gas,
         CASE WHEN generation_mwh_total <> 0 THEN least(1, greatest(0, coalesce(generation_mwh_nuclear / generation_mwh_total, 0))) END AS share_nuclear,
         CASE WHEN generation_mwh_total <> 0 THEN least(1, greatest(0, coalesce(generation_mwh_renew / generation_mwh_total, 0))) END AS share_renew
  FROM c_mix, c_stats
),
controls AS (
SELECT state_code, month_date, generation_mwh_total, generation_mwh_coal, generation_mwh_gas, generation_mwh_nuclear,
       generation_mwh_renew, share_coal, share_gas, share_nuclear, share_renew,
       coalesce(share_gas, 0) * coalesce(z_cost_gas, 0) + coalesce(share_coal, 0) * coalesce(z_cost_coal, 0) AS fuel_cost_proxy
FROM c_z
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
)
SELECT r.state_code, r.month_date, strftime(r.month_date, '%Y-%m') AS ym,
       r.price_cents_kwh AS res_price_cents_kwh, r.sales_mkwh AS res_sales_mkwh, r.customers AS res_customers,
       e.dc_count, e.total_mw, e.total_sqft, e.avg_mw, e.mw_per_100k_sqft,
       c.generation_mwh_total, c.share_coal, c.share_gas, c.share_nuclear, c.share_renew, c.fuel_cost_proxy,
       coalesce(e.total_mw, 0) / nullif(r.sales_mkwh, 0) AS dc_mw_per_res_mkwh
FROM retail r
LEFT JOIN exposure e ON e.state_code = r.state_code
LEFT JOIN controls c ON c.state_code = r.state_code AND c.month_date = r.month_date
WHERE r.sector_code = 'RES'
