-- Every element of the archived responses, with clean text, length and lower-case words.
SELECT response_no, pos, make_timestamp(epoch_us(fetched_at)) AS fetched_at, item IS NULL AS is_null,
    item.source.name AS source_name, item.url AS url, make_timestamp(epoch_us(item.published_at)) AS published_at,
    item.title AS title, item.description AS description, item.content AS content,
    CASE WHEN NOT is_null THEN regexp_replace(
        lower(coalesce(content, 'null') || ' ' || coalesce(description, 'null') || ' ' || coalesce(title, 'null')),
        '[^a-z]+', ' ', 'g'
    ) END AS clean,
    len(regexp_extract_all(clean, '[a-z]+')) + regexp_matches(clean, '^ [a-z]')::INT AS total_words,
    regexp_extract_all(lower(concat_ws(' ', content, description, title)), '[a-z]+') AS words
FROM (
    SELECT response_no, fetched_at, unnest(range(len(articles)))::INT AS pos, unnest(articles) AS item
    FROM news_responses
)
