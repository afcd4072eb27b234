-- Landing paths written more than once.
SELECT path, CAST(count(*) AS BIGINT) AS versions, min(modification_time) AS first_modified, max(modification_time) AS last_modified,
       arg_min(length, modification_time) AS taken_length, arg_max(length, modification_time) AS latest_length,
       count(DISTINCT md5(content)) = 1 AS same_content
FROM landed_files GROUP BY path HAVING count(*) > 1
