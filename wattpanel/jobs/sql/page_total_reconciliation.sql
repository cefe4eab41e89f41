-- Announced totals against delivered records per operations request.
WITH req AS (
  SELECT request_id,
         count(DISTINCT CASE WHEN http_status = 200 THEN page_id END) AS pages_ok,
         count(*) FILTER (WHERE http_status <> 200) AS failed_attempts,
         max(CASE WHEN http_status = 200 THEN total END) AS announced_total,
         min(fetched_at) AS first_fetch,
         max(fetched_at) AS last_fetch
  FROM ops_pages GROUP BY request_id
), ok AS (
  SELECT DISTINCT page_id, request_id FROM ops_pages WHERE http_status = 200
), del AS (
  SELECT ok.request_id, count(*) AS delivered
  FROM (SELECT DISTINCT page_id, row_no FROM ops_records) r JOIN ok USING (page_id)
  GROUP BY ok.request_id
)
SELECT req.request_id, pages_ok, failed_attempts, announced_total,
       coalesce(delivered, 0) AS delivered,
       announced_total - coalesce(delivered, 0) AS gap,
       coalesce(announced_total - coalesce(delivered, 0) <= 0, false) AS complete,
       first_fetch, last_fetch
FROM req LEFT JOIN del USING (request_id)
