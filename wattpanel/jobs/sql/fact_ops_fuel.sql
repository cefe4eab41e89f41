-- Five generation rows per state-month, the cost proxy on TOTAL only.
WITH c_ok AS (SELECT page_id, fetched_at FROM ops_pages WHERE http_status = 200),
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
)
SELECT state_code, month_date, 'TOTAL' AS fuel_code, generation_mwh_total AS generation_mwh, fuel_cost_proxy FROM controls
UNION ALL SELECT state_code, month_date, 'COAL', generation_mwh_coal, NULL FROM controls
UNION ALL SELECT state_code, month_date, 'GAS', generation_mwh_gas, NULL FROM controls
UNION ALL SELECT state_code, month_date, 'NUCLEAR', generation_mwh_nuclear, NULL FROM controls
UNION ALL SELECT state_code, month_date, 'RENEW', generation_mwh_renew, NULL FROM controls
