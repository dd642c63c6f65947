-- uses: last_sightings
WITH pairs AS (
    SELECT url, unnest(runs) AS first_word, unnest(runs[2:]) AS second_word
    FROM (
        SELECT url, regexp_extract_all(lower(unnest([content, description, title])), '[a-z]+') AS runs
        FROM last_sightings
    )
)
SELECT first_word, second_word, count(*) AS occurrences, count(DISTINCT url) AS document_frequency,
    count(*) * sum(count(*)) OVER ()
        / (sum(count(*)) OVER (PARTITION BY first_word) * sum(count(*)) OVER (PARTITION BY second_word)) AS lift
FROM pairs WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY document_frequency >= 3
