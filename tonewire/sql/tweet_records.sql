-- Raw tweet lines with their JSON object, if whole, and its text and tokens.
SELECT *,
    record ->> '$.text' AS text,
    regexp_extract_all(regexp_replace(coalesce(text, ''), '[RT][A-Za-z]+', ' ', 'g'), '[A-Za-z]+') AS tokens
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM tweet_lines
)
