-- uses: deliveries, agreed
WITH posts AS (
    SELECT tweet_id, words, label, label IS NOT NULL AND tweet_id % 5 <> 0 AS in_training
    FROM deliveries LEFT JOIN agreed USING (tweet_id) QUALIFY row_no = max(row_no) OVER (PARTITION BY tweet_id)
), seen AS (
    SELECT label, word, count(*) AS n FROM (SELECT label, unnest(words) AS word FROM posts WHERE in_training)
    GROUP BY ALL
), classes AS (
    SELECT label, ln(count(*)) AS prior, sum(len(words)) + (SELECT count(DISTINCT word) FROM seen) AS mass
    FROM posts WHERE in_training GROUP BY label
), hypotheses AS (
    SELECT tweet_id, words, unnest((SELECT list(label) FROM classes)) AS label FROM posts
), evidence AS (
    SELECT tweet_id, label, sum(ln((coalesce(n, 0) + 1) / mass)) AS likelihood
    FROM (SELECT tweet_id, label, unnest(words) AS word FROM hypotheses)
    JOIN classes USING (label) LEFT JOIN seen USING (label, word)
    WHERE word IN (SELECT word FROM seen) GROUP BY ALL
), odds AS (
    SELECT tweet_id, label, prior + coalesce(likelihood, 0) AS joint,
        exp(joint - max(joint) OVER (PARTITION BY tweet_id)) AS odd
    FROM hypotheses JOIN classes USING (label) LEFT JOIN evidence USING (tweet_id, label)
), posteriors AS (
    SELECT tweet_id, label, odd / sum(odd) OVER tweet AS probability FROM odds WINDOW tweet AS (PARTITION BY tweet_id)
    QUALIFY (1 - odd) / sum(odd) OVER tweet <= 1e-9
)
SELECT tweet_id, in_training, min(p.label) AS predicted, arg_min(probability, p.label) AS probability
FROM posts LEFT JOIN posteriors p USING (tweet_id) GROUP BY tweet_id, in_training
