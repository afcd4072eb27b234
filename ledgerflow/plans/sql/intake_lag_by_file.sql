-- Intake time and lag behind the latest reported period, per source file.
WITH t AS (
    SELECT _source_file, _ingested_at,
           CASE WHEN regexp_full_match(DATA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(DATA, '%Y-%m-%d') AS DATE) END AS period_date
    FROM ledger_rows
)
SELECT _source_file, CAST(count(*) AS BIGINT) AS rows, min(_ingested_at) AS ingested_at,
       min(period_date) AS earliest_period, max(period_date) AS latest_period,
       CAST(date_diff('day', max(period_date), CAST(timezone('UTC', min(_ingested_at)) AS DATE)) AS INTEGER) AS lag_days
FROM t GROUP BY 1
