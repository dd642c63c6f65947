-- uses: labelled
SELECT *, (positive - negative) / (positive + negative + neutral) AS net,
    sum(positive - negative) OVER week / sum(positive + negative + neutral) OVER week AS net_7d
FROM (
    SELECT created_at::DATE AS tweet_day,
        count(*) FILTER (score > 0) AS positive,
        count(*) FILTER (score < 0) AS negative,
        count(*) FILTER (score = 0) AS neutral
    FROM labelled WHERE created_at IS NOT NULL GROUP BY 1
) WINDOW week AS (ORDER BY tweet_day RANGE INTERVAL 6 DAYS PRECEDING)
