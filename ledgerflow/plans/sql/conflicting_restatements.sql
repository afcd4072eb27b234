-- Keys with two or more distinct balances: the kept one and the latest one.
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
latest AS (
    SELECT entity_id, period_date, account_code, closing_balance AS latest_balance,
           row_number() OVER (PARTITION BY entity_id, period_date, account_code
                              ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST,
                                       closing_balance DESC NULLS LAST) AS rl
    FROM typed
),
per_key AS (
    SELECT entity_id, period_date, account_code, count(*) AS rows, count(DISTINCT closing_balance) AS balances
    FROM typed GROUP BY ALL
)
SELECT k.entity_id, k.period_date, k.account_code, CAST(k.rows AS BIGINT) AS rows, CAST(k.balances AS BIGINT) AS balances,
       f.closing_balance AS kept_balance, l.latest_balance
FROM per_key k
JOIN flagged f ON f.entity_id IS NOT DISTINCT FROM k.entity_id AND f.period_date IS NOT DISTINCT FROM k.period_date
              AND f.account_code IS NOT DISTINCT FROM k.account_code
JOIN latest l ON l.rl = 1 AND l.entity_id IS NOT DISTINCT FROM k.entity_id AND l.period_date IS NOT DISTINCT FROM k.period_date
              AND l.account_code IS NOT DISTINCT FROM k.account_code
WHERE k.balances >= 2
