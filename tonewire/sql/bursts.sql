-- Each hashtag's runs of labelled deliveries that are at most 30 minutes apart.
-- uses: tweet_hashtags
SELECT hashtag, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS tweet_count,
    avg(score) AS mean_score
FROM (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY hashtag ORDER BY created_at) AS burst
    FROM (
        SELECT *,
            epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY hashtag ORDER BY created_at) AS silence
        FROM tweet_hashtags WHERE created_at IS NOT NULL
    )
) GROUP BY hashtag, burst
