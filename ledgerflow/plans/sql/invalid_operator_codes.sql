-- Operator codes failing the digits rule.
WITH codes AS (SELECT REG_ANS AS code, count(*) AS rows FROM ledger_rows WHERE REG_ANS IS NOT NULL GROUP BY 1)
SELECT c.code, CAST(c.rows AS BIGINT) AS rows, regexp_replace(c.code, '[^0-9]', '', 'g') AS digits,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM codes k WHERE k.code = regexp_replace(c.code, '[^0-9]', '', 'g')) THEN 1 ELSE 0 END AS INTEGER) AS entities_with_digits
FROM codes c
WHERE NOT regexp_full_match(c.code, '[0-9]+')
