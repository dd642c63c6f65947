-- uses: last_deliveries
SELECT created_at::DATE AS tweet_day, polarity,
    row_number() OVER (
        PARTITION BY created_at::DATE, polarity ORDER BY abs(score) DESC, retweet_count DESC NULLS LAST, tweet_id
    )::INT AS place,
    tweet_id, score, text
FROM last_deliveries WHERE created_at IS NOT NULL AND retweeted_id IS NULL AND score <> 0 QUALIFY place <= 10
