-- uses: last_deliveries
SELECT reach.*, polarity
FROM (
    SELECT retweeted_id, count(*) AS retweets, count(DISTINCT user_id) AS retweeters,
        coalesce(sum(followers) FILTER (turn = 1 AND user_id IS NOT NULL), 0)::BIGINT AS follower_reach
    FROM (
        SELECT retweeted_id, user_id, author.followers_count AS followers,
            row_number() OVER (PARTITION BY retweeted_id, user_id ORDER BY followers DESC NULLS LAST) AS turn
        FROM last_deliveries WHERE retweeted_id IS NOT NULL
    ) GROUP BY retweeted_id
) reach LEFT JOIN last_deliveries original ON original.tweet_id = reach.retweeted_id
