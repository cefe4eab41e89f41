-- SHA-256 of the delivered key and measure text, stripped, NULL as empty, joined by '|'.
SELECT DISTINCT page_id, row_no,
       sha256(concat_ws('|',
         coalesce(regexp_replace(period, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(location, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(sectorid, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(fueltypeid, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(generation, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(cost, '^\s+|\s+$', '', 'g'), ''),
         coalesce(regexp_replace(total_consumption_btu, '^\s+|\s+$', '', 'g'), ''))) AS row_hash
FROM ops_records
