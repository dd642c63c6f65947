-- uses: last_sightings
WITH counts AS (
    SELECT url, word, length, count(*) AS n, count(*) OVER (PARTITION BY word) AS holding
    FROM (SELECT url, len(words) AS length, unnest(words) AS word FROM last_sightings) GROUP BY url, word, length
), scores AS (
    SELECT topic, url, count(*) AS matched_words,
        sum(
            ln(1 + ((SELECT count(*) FROM last_sightings) - holding + 0.5) / (holding + 0.5))
            * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM last_sightings)))
        ) AS score
    FROM counts JOIN (
        SELECT DISTINCT topic, unnest(regexp_extract_all(lower(term), '[a-z]+')) AS word
        FROM search_terms WHERE topic IS NOT NULL
    ) USING (word) GROUP BY topic, url
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, url)::INT AS place,
    url, matched_words, score
FROM scores QUALIFY place <= 20
