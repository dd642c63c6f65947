-- uses: json_values
SELECT feed, file_name, path, json_type,
    count(*) AS value_count, count(DISTINCT line_no) AS line_count, min(line_no) AS first_line_no,
    CASE file_name
        WHEN min(file_name) OVER (PARTITION BY feed, path) THEN 'new_path'
        WHEN min(file_name) OVER (PARTITION BY feed, path, json_type) THEN 'new_type'
        ELSE 'known'
    END AS novelty,
    is_used
FROM json_values GROUP BY feed, file_name, path, json_type, is_used
