-- uses: last_deliveries, agreed, entries
SELECT side, word,
    count(*) FILTER (lower(label) = side) AS agreeing,
    count(*) FILTER (lower(label) <> side) AS opposing,
    (agreeing + 1) / (agreeing + opposing + 2) AS agreement
FROM (SELECT label, unnest(list_distinct(tokens)) AS word FROM last_deliveries JOIN agreed USING (tweet_id))
JOIN entries USING (word)
WHERE label IN ('Positive', 'Negative') GROUP BY side, word
