-- Every month between the earliest and latest valid period of raw retail, inclusive.
WITH pages AS (
  SELECT page_id, fetched_at, body FROM retail_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
), parsed AS (
  SELECT CASE WHEN json_valid(body) THEN json_extract(body, '$.response.data') END AS data FROM pages
), periods AS (
  SELECT json_extract_string(json_extract(data, '$[' || pos || ']'), '$.period') AS period
  FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM parsed WHERE json_type(data) = 'ARRAY')
), months AS (
  SELECT CAST(try_strptime(trim(period) || '-01', '%Y-%m-%d') AS DATE) AS month_date
  FROM periods WHERE period BETWEEN '2022-01' AND '2025-06' AND regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}')
), bounds AS (SELECT min(month_date) AS lo, max(month_date) AS hi FROM months)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_date FROM bounds
WHERE lo IS NOT NULL AND hi IS NOT NULL
