-- Staged operations: valid rows keyed by state, month, sector and fuel, last fetched wins.
WITH ok AS (SELECT page_id, fetched_at FROM ops_pages WHERE http_status = 200),
raw AS (
  SELECT r.*, ok.fetched_at FROM ops_records r JOIN ok USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY period, location, sectorid, fueltypeid
                             ORDER BY ok.fetched_at DESC, r.page_id DESC, r.row_no DESC) = 1
), keyed AS (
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
  FROM raw
  WHERE regexp_full_match(trim(location), '[A-Za-z]{2}')
    AND regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}')
    AND nullif(trim(fueltypeid), '') IS NOT NULL
)
SELECT state_code, month_date, ops_sector_id, fuel_code, fuel_name, generation_thousand_mwh, cost, cost_units,
       consumption_for_eg_btu, total_consumption_btu
FROM keyed
WHERE month_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code, month_date, ops_sector_id, fuel_code
                           ORDER BY fetched_at DESC, page_id DESC, row_no DESC) = 1
