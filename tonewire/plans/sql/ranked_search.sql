-- uses: word_weights
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, url)::INT AS place,
    url, matched_words, score
FROM (
    SELECT topic, url, count(*) AS matched_words, sum(weight / length) AS score
    FROM word_weights JOIN (
        SELECT DISTINCT topic, unnest(regexp_extract_all(lower(term), '[a-z]+')) AS word
        FROM search_terms WHERE topic IS NOT NULL
    ) USING (word) GROUP BY ALL
) QUALIFY place <= 20
