-- How each operations measure fares under lenient coercion.
WITH v AS (
  SELECT measure, x FROM ops_records
  UNPIVOT INCLUDE NULLS (x FOR measure IN (generation, cost, consumption_for_eg, consumption_for_eg_btu,
                                           total_consumption, total_consumption_btu))
), c AS (
  SELECT measure, x,
         coalesce(regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS plain,
         coalesce(regexp_full_match(regexp_replace(x, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS readable
  FROM v
)
SELECT measure,
       count(*) FILTER (WHERE x IS NULL) AS n_null,
       count(*) FILTER (WHERE x IS NOT NULL AND plain) AS n_plain,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT plain AND readable) AS n_cleaned,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT plain AND NOT readable) AS n_lost
FROM c GROUP BY measure
