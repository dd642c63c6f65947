-- uses: bursts, stories
WITH lifetimes AS (
    SELECT story_url, min(published_at) AS story_start, max(published_at) + INTERVAL 24 HOUR AS story_end
    FROM stories JOIN last_sightings USING (url) GROUP BY story_url
), named AS (
    SELECT story_url, word AS hashtag, count(*) AS naming_articles
    FROM stories JOIN word_weights USING (url) GROUP BY ALL
)
SELECT hashtag, first_at, story_url, last_at, tweet_count, mean_score, story_start, story_end, naming_articles,
    (epoch_us(least(last_at, story_end)) - epoch_us(greatest(first_at, story_start))) // 1000000 AS overlap_seconds
FROM bursts JOIN named USING (hashtag) JOIN lifetimes USING (story_url)
WHERE first_at <= story_end AND story_start <= last_at
