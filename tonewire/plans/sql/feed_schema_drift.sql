-- uses: json_values
SELECT feed, path, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    count(*) AS value_count, count(*) - count(kind) AS null_count,
    min(file_name) AS first_file, max(file_name) AS last_file,
    CASE
        WHEN count(DISTINCT type_since) FILTER (kind IS NOT NULL) > 1 THEN 'retyped'
        WHEN count(DISTINCT kind) > 1 THEN 'mixed'
        WHEN last_file < feed_last THEN 'gone'
        WHEN first_file > feed_first THEN 'added'
        ELSE 'stable'
    END AS status,
    is_used
FROM (
    SELECT *, nullif(json_type, 'null') AS kind, min(file_name) OVER (PARTITION BY feed, path, json_type) AS type_since,
        min(file_name) OVER (PARTITION BY feed) AS feed_first, max(file_name) OVER (PARTITION BY feed) AS feed_last
    FROM json_values
) GROUP BY feed, path, is_used, feed_first, feed_last
