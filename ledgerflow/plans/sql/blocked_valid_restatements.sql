-- Keys whose invalid first arrival blocked a later clean delivery.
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
clean AS (
    SELECT entity_id, period_date, account_code, count(*) AS clean_rows, min(_ingested_at) AS first_clean_at
    FROM typed
    WHERE coalesce(regexp_full_match(entity_id, '[0-9]+'), false) AND account_code IS NOT NULL AND closing_balance IS NOT NULL
    GROUP BY ALL
)
SELECT f.entity_id, f.period_date, f.account_code,
       list_filter([CASE WHEN NOT f.entity_id_valid THEN 'entity_id_valid' END,
                        CASE WHEN NOT f.account_present THEN 'account_present' END,
                        CASE WHEN NOT f.balance_numeric THEN 'balance_numeric' END], lambda x: x IS NOT NULL) AS failed_rules,
       CAST(c.clean_rows AS BIGINT) AS clean_rows, c.first_clean_at
FROM flagged f
JOIN clean c ON c.entity_id IS NOT DISTINCT FROM f.entity_id AND c.period_date IS NOT DISTINCT FROM f.period_date
            AND c.account_code IS NOT DISTINCT FROM f.account_code
WHERE NOT (f.entity_id_valid AND f.account_present AND f.balance_numeric)
