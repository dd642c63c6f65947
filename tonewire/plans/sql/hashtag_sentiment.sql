-- uses: tweet_hashtags
SELECT hashtag,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral,
    avg(score) AS mean_score, count(DISTINCT user_id) AS authors
FROM tweet_hashtags GROUP BY hashtag
