-- uses: application_cells
SELECT column_name, if(is_text, 'text', 'numeric') AS kind,
    count(*) FILTER (text IS NULL OR isnan(number)) AS missing_count,
    missing_count / count(*) AS missing_rate,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS missing_rank,
    CASE WHEN column_name = 'sk_id_curr' THEN 'id'
         WHEN column_name = 'target' THEN 'label'
         WHEN missing_rate > 0.40 AND column_name <> 'ext_source_1' THEN 'dropped' ELSE 'kept' END AS decision
FROM application_cells
GROUP BY column_name, is_text
