-- uses: last_deliveries
WITH judged AS (
    SELECT tweet_id, rater, min(label) AS label FROM tweet_labels WHERE rater IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT label) = 1
), pairs AS (
    SELECT tweet_id, a.rater, b.rater AS peer, a.label, a.label <> b.label AS differs
    FROM judged AS a JOIN judged AS b USING (tweet_id) WHERE a.rater <> b.rater
), pairable AS (
    -- Each judgement that has a peer, once among all raters and once without each other rater.
    SELECT left_out, label, avg(differs::INT) AS disagreement
    FROM pairs JOIN (SELECT rater AS left_out FROM judged UNION SELECT NULL)
        ON left_out IS DISTINCT FROM rater AND left_out IS DISTINCT FROM peer
    GROUP BY left_out, tweet_id, rater, label
), alphas AS (
    SELECT left_out, 1 - (sum(n) - 1) * sum(observed) / nullif(sum(n) * sum(n) - sum(n * n), 0) AS alpha
    FROM (SELECT left_out, count(*) AS n, sum(disagreement) AS observed FROM pairable GROUP BY left_out, label)
    GROUP BY left_out
)
SELECT rater, count(*) AS judgements,
    (SELECT count(*) FROM pairs WHERE pairs.rater = judged.rater) AS peer_pairs,
    (SELECT count(*) FROM pairs WHERE pairs.rater = judged.rater AND differs) AS peer_mismatches,
    count(polarity) AS scored, count(*) FILTER (polarity <> label) AS score_mismatches,
    (SELECT alpha FROM alphas WHERE left_out IS NULL) AS alpha,
    (SELECT alpha FROM alphas WHERE left_out = judged.rater) AS alpha_without
FROM judged LEFT JOIN (SELECT tweet_id, polarity FROM last_deliveries WHERE length(text) >= 2) USING (tweet_id)
GROUP BY rater
