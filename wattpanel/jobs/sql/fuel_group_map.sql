-- Fuel group of every delivered (trimmed code, trimmed name), first matching rule wins.
WITH pairs AS (SELECT DISTINCT trim(fueltypeid) AS fuel_code, trim(fuel_type_description) AS fuel_name FROM ops_records)
SELECT fuel_code, fuel_name,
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
FROM pairs
