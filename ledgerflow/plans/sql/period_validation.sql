-- Every request checked against the accepted range.
SELECT request_id, year, quarter,
       year IS NOT NULL AND quarter IS NOT NULL AND quarter BETWEEN 1 AND 4 AND year >= 2010 AS valid,
       CASE WHEN year IS NULL OR quarter IS NULL THEN 'missing'
            WHEN quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
            WHEN year < 2010 THEN 'too_early' END AS reason,
       CASE WHEN year IS NOT NULL AND quarter IS NOT NULL AND quarter BETWEEN 1 AND 4 AND year >= 2010
            THEN CAST(quarter AS VARCHAR) || 'T' || CAST(year AS VARCHAR) END AS label
FROM quarter_requests
