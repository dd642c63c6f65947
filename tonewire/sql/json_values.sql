-- Every value inside the whole JSON objects of both raw feeds, with its path and type. Of repeated keys, the last.
-- uses: tweet_records, news_records
WITH RECURSIVE nodes AS (
    SELECT feed, file_name, line_no, id, parent, key, type
    FROM (
        SELECT 'tweets' AS feed, file_name, line_no, record FROM tweet_records
        UNION ALL
        SELECT 'news', file_name, line_no, record FROM news_records
    ), json_tree(record)
    QUALIFY id = max(id) OVER (PARTITION BY feed, line_no, parent, key)
), walked AS (
    SELECT *, '$' AS path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.*, path || CASE walked.type WHEN 'ARRAY' THEN '[]' ELSE '.' || nodes.key END
    FROM walked JOIN nodes ON nodes.feed = walked.feed AND nodes.line_no = walked.line_no AND nodes.parent = walked.id
)
SELECT feed, file_name, line_no, path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number' END AS json_type,
    CASE feed WHEN 'tweets' THEN path = '$.text' ELSE path IN (
        '$.articles', '$.articles[]', '$.articles[].title', '$.articles[].description', '$.articles[].content'
    ) END AS is_used
FROM walked WHERE parent IS NOT NULL
