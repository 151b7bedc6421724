-- The newest accepted line of each delivered credit.
-- uses: ingest_bureau_extract
SELECT p.* EXCLUDE (line_id, line_status), line_id
FROM ingest_bureau_extract p JOIN bureau_extract USING (line_id)
WHERE line_status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY extracted_at DESC, line_id DESC) = 1
