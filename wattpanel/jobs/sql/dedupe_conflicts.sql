-- Operations keys delivered more than once with differing content, and how far generation moved.
WITH ok AS (SELECT page_id, fetched_at FROM ops_pages WHERE http_status = 200),
d AS (
  SELECT DISTINCT r.page_id, r.row_no, ok.fetched_at, period, location, sectorid, fueltypeid,
         sha256(concat_ws('|',
           coalesce(regexp_replace(period, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(location, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(sectorid, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(fueltypeid, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(generation, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(cost, '^\s+|\s+$', '', 'g'), ''),
           coalesce(regexp_replace(total_consumption_btu, '^\s+|\s+$', '', 'g'), ''))) AS h,
         CASE WHEN regexp_full_match(regexp_replace(generation, '[^0-9.+-]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(regexp_replace(generation, '[^0-9.+-]', '', 'g') AS DOUBLE) END AS g
  FROM ops_records r JOIN ok USING (page_id)
)
SELECT period, location, sectorid, fueltypeid, count(*) AS n_records, count(DISTINCT h) AS n_versions,
       arg_min_null(g, (fetched_at, page_id, row_no)) AS first_generation,
       arg_max_null(g, (fetched_at, page_id, row_no)) AS last_generation,
       max(g) - min(g) AS max_abs_change
FROM d GROUP BY period, location, sectorid, fueltypeid
HAVING count(DISTINCT h) >= 2
