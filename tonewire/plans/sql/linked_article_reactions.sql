-- uses: last_sightings, tweet_links
SELECT url, title,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral,
    min(created_at) AS first_tweet_at
FROM last_sightings LEFT JOIN tweet_links USING (url) GROUP BY url, title
