-- uses: labelled, terms
SELECT term, window_start, count(*) AS tweet_count, count(*) FILTER (score < 0) AS negative
FROM (
    SELECT term, score, date_trunc('hour', created_at) - to_hours(unnest(range(6))) AS window_start
    FROM labelled JOIN terms ON contains(clean, term) WHERE created_at IS NOT NULL
) GROUP BY term, window_start HAVING tweet_count >= 5 AND negative > tweet_count / 2
