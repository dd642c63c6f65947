-- The articles of the raw news lines, with clean text and length.
-- uses: news_records
SELECT line_no, pos, item,
    coalesce(json_type(item) = 'NULL', true) AS is_null,
    item ->> '$.content' AS content, item ->> '$.description' AS description, item ->> '$.title' AS title,
    CASE WHEN NOT is_null THEN regexp_replace(
        lower(coalesce(content, 'null') || ' ' || coalesce(description, 'null') || ' ' || coalesce(title, 'null')),
        '[^a-z]+', ' ', 'g'
    ) END AS clean,
    len(regexp_extract_all(clean, '[a-z]+')) + regexp_matches(clean, '^ [a-z]')::INT AS total_words
FROM (SELECT line_no, unnest(range(len(items)))::INT AS pos, unnest(items) AS item FROM news_records)
