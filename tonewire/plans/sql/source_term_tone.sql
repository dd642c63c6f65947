-- uses: last_sightings, moods, terms
WITH tones AS (
    SELECT url, coalesce(sum(pos - neg), 0) AS score
    FROM (SELECT url, unnest(list_distinct(words)) AS word FROM last_sightings) LEFT JOIN moods USING (word)
    GROUP BY url
)
SELECT term, source_name, count(*) AS article_count, avg(score) AS mean_score,
    sum(sum(score)) OVER rest / sum(count(*)) OVER rest AS others_mean_score
FROM (SELECT url, source_name, array_to_string(words, ' ') AS spaced FROM last_sightings WHERE source_name IS NOT NULL)
JOIN tones USING (url) JOIN terms ON contains(spaced, term)
GROUP BY term, source_name
WINDOW rest AS (PARTITION BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
