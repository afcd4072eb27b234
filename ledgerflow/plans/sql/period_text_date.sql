-- Distinct period texts with the date they read as (strict yyyy-MM-dd).
SELECT DATA AS text,
       CASE WHEN regexp_full_match(DATA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(DATA, '%Y-%m-%d') AS DATE) END AS period_date,
       count(*) AS rows
FROM ledger_rows
WHERE DATA IS NOT NULL
GROUP BY DATA
