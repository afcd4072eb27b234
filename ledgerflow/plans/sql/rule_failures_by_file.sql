-- Rule failures per survivor source file.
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
per AS (
    SELECT _source_file, count(*) AS survivors,
           count(*) FILTER (WHERE NOT entity_id_valid) AS f1, count(*) FILTER (WHERE NOT account_present) AS f2,
           count(*) FILTER (WHERE NOT balance_numeric) AS f3, count(*) FILTER (WHERE NOT period_plausible) AS f4
    FROM flagged GROUP BY 1
),
long AS (
    SELECT _source_file, survivors, 'entity_id_valid' AS rule, f1 AS failed FROM per
    UNION ALL SELECT _source_file, survivors, 'account_present', f2 FROM per
    UNION ALL SELECT _source_file, survivors, 'balance_numeric', f3 FROM per
    UNION ALL SELECT _source_file, survivors, 'period_plausible', f4 FROM per
)
SELECT _source_file, rule, CAST(survivors AS BIGINT) AS survivors, CAST(failed AS BIGINT) AS failed
FROM long WHERE failed > 0
