-- Gold from every bronze row (no cut-off time given).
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
silver AS (
    SELECT entity_id, period_date, account_code, account_name, closing_balance, _source_file, _ingested_at
    FROM flagged
    WHERE entity_id_valid AND account_present AND balance_numeric
),
sums AS (
    SELECT entity_id, period_date,
           CAST(sum(CASE WHEN substr(account_code, 1, 1) = '3' THEN closing_balance ELSE 0 END) AS DECIMAL(28,2)) AS revenue,
           CAST(sum(CASE WHEN substr(account_code, 1, 1) = '4' THEN closing_balance ELSE 0 END) AS DECIMAL(28,2)) AS expense
    FROM silver
    WHERE substr(account_code, 1, 1) IN ('3', '4')
    GROUP BY entity_id, period_date
),
cents AS (
    SELECT *, CAST(revenue - expense AS DECIMAL(29,2)) AS net_result,
           CAST((revenue - expense) * 100 AS HUGEINT) AS n,
           CAST(revenue * 100 AS HUGEINT) AS m
    FROM sums
),
gold AS (
    SELECT entity_id, period_date, revenue, expense, net_result,
           CAST(CAST(sign(n) * sign(m) * ((((2 * abs(n) * 1000000000 + abs(m)) // nullif(2 * abs(m), 0) + 5) // 10 + 5000) // 10000) AS DECIMAL(38,0)) / 100 AS DECIMAL(35,2)) AS margin_pct
    FROM cents
)
SELECT * FROM gold
