-- uses: last_deliveries, agreed
SELECT kind AS label,
    count(*) FILTER (truth = kind) AS labelled,
    count(*) FILTER (polarity = kind) AS predicted,
    count(*) FILTER (truth = polarity) AS correct,
    correct / nullif(predicted, 0) AS precision_rate,
    correct / nullif(count(*) FILTER (truth = kind), 0) AS recall_rate,
    2 * correct / nullif(predicted + count(*) FILTER (truth = kind), 0) AS f1
FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS kind)
LEFT JOIN (SELECT label AS truth, polarity FROM last_deliveries JOIN agreed USING (tweet_id) WHERE score IS NOT NULL)
    ON kind IN (truth, polarity)
GROUP BY kind
