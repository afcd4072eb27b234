-- Rows repeating an earlier row exactly, per source file.
WITH per_row AS (SELECT _source_file, count(*) AS n FROM ledger_rows GROUP BY ALL)
SELECT _source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM ledger_rows GROUP BY ALL)
GROUP BY _source_file
HAVING sum(n) - count(*) > 0
