-- uses: last_deliveries
WITH RECURSIVE holdings AS (
    SELECT tweet_id, word, CASE WHEN pos <> neg THEN pos::DOUBLE END AS seed
    FROM (SELECT tweet_id, unnest(list_distinct(words)) AS word FROM last_deliveries) LEFT JOIN moods USING (word)
), spread AS (
    SELECT 0 AS step, word, seed IS NOT NULL AS is_seed, count(*) AS tweet_count, coalesce(seed, 0.5) AS positivity
    FROM holdings GROUP BY word, seed
    UNION ALL
    SELECT step + 1, word, seed IS NOT NULL, count(*), coalesce(seed, avg(mean))
    FROM (
        SELECT step, word, seed, avg(positivity) OVER (PARTITION BY tweet_id) AS mean
        FROM spread JOIN holdings USING (word) WHERE step < 10
    ) GROUP BY step, word, seed
)
SELECT word, is_seed, tweet_count, positivity FROM spread WHERE step = 10
