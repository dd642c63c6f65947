SELECT source,
    CASE sign(score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS polarity,
    count(*) AS document_count
FROM (
    SELECT source, regexp_extract_all(regexp_replace(text, '[RT][A-Za-z]+', ' ', 'g'), '[A-Za-z]+') AS tokens,
        CASE WHEN len(tokens) > 0 THEN
            len(list_intersect(tokens, ['best', 'lean', 'work', 'thing', 'than', 'elle', 'eren', 'well-known']))
            - len(list_intersect(tokens, ['worthless', 'thin', 'then', 'ment', 'eren']))
        END AS score
    FROM documents WHERE length(text) >= 2
) GROUP BY ALL
