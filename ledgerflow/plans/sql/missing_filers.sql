-- Operators that reported a quarter but not the next one, up to the latest quarter in silver.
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
q AS (SELECT DISTINCT entity_id, year(period_date) * 4 + quarter(period_date) - 1 AS qi FROM silver),
latest AS (SELECT max(qi) AS m FROM q)
SELECT a.entity_id,
       last_day(make_date(CAST(a.qi // 4 AS INTEGER), CAST((a.qi % 4 + 1) * 3 AS INTEGER), 1)) AS reported_period,
       last_day(make_date(CAST((a.qi + 1) // 4 AS INTEGER), CAST(((a.qi + 1) % 4 + 1) * 3 AS INTEGER), 1)) AS missing_period
FROM q a, latest
WHERE a.qi < latest.m
  AND NOT EXISTS (SELECT 1 FROM q b WHERE b.entity_id = a.entity_id AND b.qi = a.qi + 1)
