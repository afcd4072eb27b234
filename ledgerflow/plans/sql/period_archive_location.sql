-- Valid requested quarters, their archive location and stored archive count.
WITH p AS (
    SELECT DISTINCT year, quarter, CAST(quarter AS VARCHAR) || 'T' || CAST(year AS VARCHAR) AS label
    FROM quarter_requests
    WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4 AND year >= 2010
)
SELECT year, quarter, label, '/raw/statements/' || CAST(year AS VARCHAR) || '/' || label || '.zip' AS location,
       CAST((SELECT count(*) FROM archives a WHERE ends_with(a.path, '/' || CAST(p.year AS VARCHAR) || '/' || p.label || '.zip')) AS BIGINT) AS archives
FROM p
