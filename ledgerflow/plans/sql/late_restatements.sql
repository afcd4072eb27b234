-- Per operator, re-deliveries of already-filed keys arriving more than 365 days after their period.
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
late AS (
    SELECT t.entity_id, t.period_date, t.account_code, t.closing_balance, t._ingested_at, f.closing_balance AS kept
    FROM typed t
    JOIN flagged f ON f.entity_id IS NOT DISTINCT FROM t.entity_id AND f.period_date = t.period_date
                  AND f.account_code IS NOT DISTINCT FROM t.account_code
    WHERE t.period_date IS NOT NULL
      AND t._ingested_at > (SELECT min(x._ingested_at) FROM typed x
                            WHERE x.entity_id IS NOT DISTINCT FROM t.entity_id AND x.period_date = t.period_date
                              AND x.account_code IS NOT DISTINCT FROM t.account_code)
      AND date_diff('day', t.period_date, CAST(timezone('UTC', t._ingested_at) AS DATE)) > 365
)
SELECT entity_id, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT (period_date, account_code)) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE closing_balance IS DISTINCT FROM kept) AS BIGINT) AS changed_rows,
       max(_ingested_at) AS last_at
FROM late
GROUP BY entity_id
