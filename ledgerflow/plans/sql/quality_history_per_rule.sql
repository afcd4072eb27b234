-- One row per rule of each silver event that carries metrics, newest first.
WITH events AS (
    SELECT *, json_extract(details, '$.quality') AS q
    FROM quality_events
    WHERE table_name = 'silver_statements' AND json_valid(details)
      AND json_type(details, '$.quality') IS NOT NULL AND json_type(details, '$.quality') <> 'NULL'
),
rules AS (
    SELECT timestamp, batch_id, unnest(CAST(json_extract(q, '$.rules') AS JSON[])) AS r
    FROM events
    WHERE json_type(q, '$.rules') = 'ARRAY'
)
SELECT timestamp, batch_id, CASE WHEN json_type(json_extract(r, '$.name')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.name'), '$') END AS rule_name, CASE WHEN json_type(json_extract(r, '$.action')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.action'), '$') END AS action,
       CASE WHEN json_type(json_extract(r, '$.passed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.passed') AS BIGINT) END AS passed, CASE WHEN json_type(json_extract(r, '$.failed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.failed') AS BIGINT) END AS failed
FROM rules
