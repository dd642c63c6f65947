-- uses: last_deliveries, scored_records
WITH dump AS (
    SELECT (record ->> '$.id')::BIGINT AS tweet_id, (record ->> '$.retweet_count')::BIGINT AS retweet_count,
        polarity, line_no
    FROM scored_records WHERE tweet_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY tweet_id)
)
SELECT tweet_id,
    CASE WHEN line_no IS NULL THEN 'archive' WHEN row_no IS NULL THEN 'dump' ELSE 'both' END AS origin,
    CASE WHEN line_no IS NULL THEN a.retweet_count ELSE d.retweet_count END AS retweet_count,
    CASE WHEN line_no IS NULL THEN a.polarity ELSE d.polarity END AS polarity
FROM last_deliveries a FULL JOIN dump d USING (tweet_id)
WHERE tweet_id NOT IN (
    SELECT (record ->> '$.delete.status.id')::BIGINT AS deleted FROM tweet_records WHERE deleted IS NOT NULL
)
