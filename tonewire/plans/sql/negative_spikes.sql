-- uses: labelled
SELECT *,
    CASE WHEN baseline > 0 AND baseline < 1
        THEN round((negative - tweet_count * baseline) / sqrt(tweet_count * baseline * (1 - baseline)), 9) >= 3
        ELSE false
    END AS is_spike
FROM (
    SELECT *, sum(negative) OVER week / sum(tweet_count) OVER week AS baseline
    FROM (
        SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS tweet_count,
            count(*) FILTER (score < 0) AS negative
        FROM labelled WHERE created_at IS NOT NULL GROUP BY 1
    ) WINDOW week AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
