-- Every distinct balance delivered for keys delivered with more than one balance.
WITH typed AS (
    SELECT REG_ANS AS entity_id,
           CASE WHEN regexp_full_match(DATA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(DATA, '%Y-%m-%d') AS DATE) END AS period_date,
           CD_CONTA_CONTABIL AS account_code,
           DESCRICAO AS account_name,
           TRY_CAST(replace(VL_SALDO_FINAL, ',', '.') AS DECIMAL(18,2)) AS closing_balance,
           _source_file,
           _ingested_at,
           VL_SALDO_FINAL AS raw_balance
    FROM ledger_rows
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY entity_id, period_date, account_code
                              ORDER BY _ingested_at NULLS LAST, _source_file NULLS LAST,
                                       closing_balance NULLS LAST, account_name NULLS LAST,
                                       raw_balance NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY entity_id, period_date, account_code) AS key_rows
    FROM typed
),
flagged AS (
    SELECT *,
           coalesce(regexp_full_match(entity_id, '[0-9]+'), false) AS entity_id_valid,
           account_code IS NOT NULL AS account_present,
           closing_balance IS NOT NULL AS balance_numeric,
           coalesce(period_date BETWEEN DATE '2010-01-01' AND current_date, false) AS period_plausible
    FROM ranked
    WHERE rn = 1
),
per_balance AS (
    SELECT entity_id, period_date, account_code, closing_balance, count(*) AS deliveries,
           min(_ingested_at) AS first_at, max(_ingested_at) AS last_at
    FROM typed WHERE closing_balance IS NOT NULL GROUP BY ALL
),
restated AS (
    SELECT entity_id, period_date, account_code FROM per_balance GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.entity_id, p.period_date, p.account_code, p.closing_balance, CAST(p.deliveries AS BIGINT) AS deliveries,
       p.first_at, p.last_at, coalesce(p.closing_balance = f.closing_balance AND f.entity_id_valid AND f.account_present, false) AS kept
FROM per_balance p
JOIN restated r ON r.entity_id IS NOT DISTINCT FROM p.entity_id AND r.period_date IS NOT DISTINCT FROM p.period_date
               AND r.account_code IS NOT DISTINCT FROM p.account_code
LEFT JOIN flagged f ON f.entity_id IS NOT DISTINCT FROM p.entity_id AND f.period_date IS NOT DISTINCT FROM p.period_date
               AND f.account_code IS NOT DISTINCT FROM p.account_code
