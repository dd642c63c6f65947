-- uses: last_deliveries
WITH RECURSIVE links AS (
    SELECT t.tweet_id, t.score, t.polarity, p.tweet_id AS parent
    FROM last_deliveries t LEFT JOIN last_deliveries p ON p.tweet_id = t.in_reply_to_id AND p.tweet_id < t.tweet_id
), threads AS (
    SELECT tweet_id AS root_id, polarity AS root_polarity, tweet_id, score, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT root_id, root_polarity, l.tweet_id, l.score, depth + 1 FROM threads t JOIN links l ON l.parent = t.tweet_id
)
SELECT root_id, count(*) AS replies, max(depth) AS max_depth, root_polarity,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral
FROM threads WHERE depth > 0 GROUP BY root_id, root_polarity
