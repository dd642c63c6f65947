-- Each distinct article with its story: all that it reaches through three shared keywords.
-- uses: word_weights
WITH RECURSIVE keywords AS (
    SELECT url, word FROM word_weights
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY round(weight, 9) DESC, word) <= 5
), linked AS (
    SELECT a.url, b.url AS other FROM keywords a JOIN keywords b USING (word) GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT url, url AS origin FROM last_sightings
    UNION
    SELECT other, origin FROM reached JOIN linked USING (url) WHERE origin < other
)
SELECT url, min(origin) AS story_url, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM reached GROUP BY url
