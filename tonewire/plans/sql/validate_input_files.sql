-- uses: tweet_records, news_records
SELECT feed, file_name,
    CASE
        WHEN regexp_full_match(coalesce(line, ''), '[\s\x0B]*') THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        ELSE finding
    END AS verdict,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT 'tweets' AS feed, file_name, line_no, line, record,
        CASE
            WHEN text IS NULL THEN 'no_text'
            WHEN length(text) < 2 THEN 'too_short'
            WHEN len(tokens) = 0 THEN 'no_tokens'
            ELSE 'ok'
        END AS finding
    FROM tweet_records
    UNION ALL
    SELECT 'news', file_name, line_no, line, record,
        CASE
            WHEN items IS NULL THEN 'no_list'
            WHEN len(items) = 0 THEN 'empty_list'
            WHEN list_contains(json_type(record, '$.articles[*]'), 'NULL') THEN 'null_article'
            ELSE 'ok'
        END
    FROM news_records
) GROUP BY ALL
