-- The scored rows whose outcome is known.
-- uses: scored_rows
SELECT * FROM scored_rows WHERE target IN (0, 1)
