-- uses: labelled
WITH daily AS (
    SELECT tweet_day, token, count(*) AS tweet_count, avg(score) AS mean_score
    FROM (SELECT created_at::DATE AS tweet_day, score, unnest(list_distinct(tokens)) AS token FROM labelled)
    WHERE tweet_day IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(e.tweet_count), 0)::BIGINT AS earlier_count
    FROM daily d LEFT JOIN daily e ON e.token = d.token AND e.tweet_day BETWEEN d.tweet_day - 7 AND d.tweet_day - 1
    WHERE d.tweet_count >= 3 GROUP BY ALL
)
SELECT tweet_day,
    row_number() OVER (PARTITION BY tweet_day ORDER BY tweet_count / (earlier_count + 1) DESC, token)::INT AS place,
    token, tweet_count, earlier_count, mean_score
FROM compared QUALIFY place <= 20
