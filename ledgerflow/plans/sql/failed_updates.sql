-- Fail-rule violations per event, repeated event rows counted once.
WITH events AS (
    SELECT *, json_extract(details, '$.quality') AS q
    FROM (SELECT DISTINCT * FROM quality_events)
    WHERE table_name = 'silver_statements' AND json_valid(details)
      AND json_type(details, '$.quality') IS NOT NULL AND json_type(details, '$.quality') <> 'NULL'
),
rules AS (
    SELECT timestamp, batch_id, CASE WHEN json_type(json_extract(q, '$.input_rows')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(q, '$.input_rows') AS BIGINT) END AS input_rows,
           unnest(CAST(json_extract(q, '$.rules') AS JSON[])) AS r
    FROM events
    WHERE json_type(q, '$.rules') = 'ARRAY'
)
SELECT timestamp, batch_id, CASE WHEN json_type(json_extract(r, '$.name')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.name'), '$') END AS rule_name, CASE WHEN json_type(json_extract(r, '$.failed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.failed') AS BIGINT) END AS failed, input_rows
FROM rules
WHERE CASE WHEN json_type(json_extract(r, '$.action')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.action'), '$') END = 'fail' AND CASE WHEN json_type(json_extract(r, '$.failed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.failed') AS BIGINT) END > 0
