-- Silver events that carry metrics, newest first, with the rules array in payload order.
WITH events AS (
    SELECT *, json_extract(details, '$.quality') AS q
    FROM quality_events
    WHERE table_name = 'silver_statements' AND json_valid(details)
      AND json_type(details, '$.quality') IS NOT NULL AND json_type(details, '$.quality') <> 'NULL'
)
SELECT timestamp, batch_id,
       CASE WHEN json_type(json_extract(q, '$.input_rows')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(q, '$.input_rows') AS BIGINT) END AS input_rows,
       CASE WHEN json_type(json_extract(q, '$.dropped_rows')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(q, '$.dropped_rows') AS BIGINT) END AS dropped_rows,
       CASE WHEN json_type(q, '$.rules') = 'ARRAY' THEN
           list_transform(CAST(json_extract(q, '$.rules') AS JSON[]), lambda r: struct_pack(
               name := CASE WHEN json_type(json_extract(r, '$.name')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.name'), '$') END,
               action := CASE WHEN json_type(json_extract(r, '$.action')) = 'VARCHAR' THEN json_extract_string(json_extract(r, '$.action'), '$') END,
               passed := CASE WHEN json_type(json_extract(r, '$.passed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.passed') AS BIGINT) END,
               failed := CASE WHEN json_type(json_extract(r, '$.failed')) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.failed') AS BIGINT) END))
       END AS rules
FROM events
ORDER BY timestamp DESC, batch_id DESC
