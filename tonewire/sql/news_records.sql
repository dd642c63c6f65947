-- Raw news lines with their JSON object, if whole, and its list of articles.
SELECT *, CASE WHEN json_type(record, '$.articles') = 'ARRAY' THEN json_extract(record, '$.articles[*]') END AS items
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM news_lines
)
