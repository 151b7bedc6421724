-- uses: winning_records
SELECT *, NULL::BIGINT AS line_id, 'kept' AS row_state FROM bureau ANTI JOIN winning_records USING (sk_id_bureau)
UNION ALL
SELECT *, if(EXISTS (FROM bureau b WHERE b.sk_id_bureau = w.sk_id_bureau), 'updated', 'inserted') FROM winning_records w
