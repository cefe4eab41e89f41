-- Lineage of every operations page, api key values replaced by REDACTED.
SELECT page_id,
       'operational-data' AS source_name,
       regexp_replace(request_url, 'api_key=[^&]*', 'api_key=REDACTED', 'g') AS source_ref,
       fetched_at AS ingested_at
FROM ops_pages
