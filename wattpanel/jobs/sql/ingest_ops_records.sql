-- Raw operations: last delivery per source key as delivered, lenient numbers, hash, lineage.
WITH ok AS (
  SELECT page_id, fetched_at, regexp_replace(request_url, 'api_key=[^&]*', 'api_key=REDACTED', 'g') AS source_ref
  FROM ops_pages WHERE http_status = 200
), last AS (
  SELECT r.*, ok.fetched_at, ok.source_ref
  FROM ops_records r JOIN ok USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY period, location, sectorid, fueltypeid
                             ORDER BY ok.fetched_at DESC, r.page_id DESC, r.row_no DESC) = 1
)
SELECT period, location, sectorid, fueltypeid,
       state_description AS statedescription, sector_description AS sectordescription,
       fuel_type_description AS fueltypedescription,
       CASE WHEN regexp_full_match(regexp_replace(generation, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(generation, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS generation,
       CASE WHEN regexp_full_match(regexp_replace(cost, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(cost, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS cost,
       CASE WHEN regexp_full_match(regexp_replace(consumption_for_eg, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(consumption_for_eg, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS consumption_for_eg,
       CASE WHEN regexp_full_match(regexp_replace(consumption_for_eg_btu, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(consumption_for_eg_btu, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS consumption_for_eg_btu,
       CASE WHEN regexp_full_match(regexp_replace(total_consumption, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(total_consumption, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS total_consumption,
       CASE WHEN regexp_full_match(regexp_replace(total_consumption_btu, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(total_consumption_btu, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS total_consumption_btu,
       generation_units, cost_units, source_ref,
       sha256(concat_ws('|',
         coalesce(regexp_replace(period, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(location, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(sectorid, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(fueltypeid, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(generation, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(cost, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(total_consumption_btu, '^\s+|\s+$', '', 'g'), ''))) AS source_row_hash,
       fetched_at, page_id, row_no, consumption_for_eg_units, consumption_for_eg_btu_units,
       total_consumption_units, total_consumption_btu_units
FROM last
