-- uses: last_deliveries
WITH RECURSIVE edges AS (
    SELECT user_id, retweeted_user_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM last_deliveries WHERE user_id <> retweeted_user_id GROUP BY 1, 2
), accounts AS (
    SELECT user_id, count(*) OVER () AS n FROM (SELECT user_id FROM edges UNION SELECT target FROM edges)
), flows AS (
    SELECT user_id, target, share FROM edges UNION ALL SELECT user_id, user_id, 0 FROM accounts
), ranks AS (
    SELECT 0 AS step, user_id, n, 1 / n AS influence FROM accounts
    UNION ALL
    SELECT step + 1, target, n,
        0.15 / n + 0.85 * (sum(influence * share) + (1 - sum(sum(influence * share)) OVER ()) / n)
    FROM ranks JOIN flows USING (user_id) WHERE step < 20 GROUP BY step, target, n
)
SELECT user_id, influence, mean_score
FROM ranks LEFT JOIN (SELECT user_id, avg(score) AS mean_score FROM last_deliveries GROUP BY 1) USING (user_id)
WHERE step = 20
