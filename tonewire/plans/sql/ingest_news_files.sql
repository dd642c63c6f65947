-- uses: file_articles
SELECT row_number() OVER (ORDER BY line_no, pos) - 1 AS doc_id, line_no, pos, is_null,
    item ->> '$.source.name' AS source_name,
    item ->> '$.url' AS url,
    try_strptime(item ->> '$.publishedAt', '%Y-%m-%dT%H:%M:%SZ') AS published_at,
    title, description, content
FROM file_articles
