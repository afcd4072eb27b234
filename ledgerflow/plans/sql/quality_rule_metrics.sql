-- Passed and failed counts per rule over the survivors.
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
totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT (entity_id_valid AND account_present AND balance_numeric)) AS dropped,
           count(*) FILTER (WHERE NOT entity_id_valid) AS f1,
           count(*) FILTER (WHERE NOT account_present) AS f2,
           count(*) FILTER (WHERE NOT balance_numeric) AS f3,
           count(*) FILTER (WHERE NOT period_plausible) AS f4
    FROM flagged
)
SELECT rule, action, CAST(n - failed AS BIGINT) AS passed, CAST(failed AS BIGINT) AS failed,
       CAST(n AS BIGINT) AS input_rows, CAST(dropped AS BIGINT) AS dropped_rows
FROM totals,
     (VALUES ('entity_id_valid', 'drop', 1), ('account_present', 'drop', 2),
             ('balance_numeric', 'drop', 3), ('period_plausible', 'fail', 4)) AS r(rule, action, i),
     LATERAL (SELECT CASE i WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 ELSE f4 END AS failed)
