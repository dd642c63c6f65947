-- uses: last_deliveries
SELECT created_at::DATE AS tweet_day,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral,
    count(*) FILTER (collected_at::DATE > created_at::DATE) AS late_tweets
FROM last_deliveries WHERE created_at IS NOT NULL AND score IS NOT NULL GROUP BY 1
