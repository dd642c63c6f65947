-- Each distinct article's words with their occurrences times IDF.
-- uses: last_sightings
SELECT url, word, length,
    count(*) * log10((SELECT count(*) FROM last_sightings) / count(*) OVER (PARTITION BY word)) AS weight
FROM (SELECT url, len(words) AS length, unnest(words) AS word FROM last_sightings)
GROUP BY url, word, length
