-- (table, batch) pairs logged more than once.
SELECT table_name, batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT details) AS BIGINT) AS payloads,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM quality_events GROUP BY ALL HAVING count(*) > 1
