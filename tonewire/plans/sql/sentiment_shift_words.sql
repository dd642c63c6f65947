-- uses: labelled, moods
WITH dated AS (SELECT created_at::DATE AS day, tokens FROM labelled WHERE created_at IS NOT NULL),
sizes AS (SELECT day, count(*) AS size FROM dated GROUP BY day),
uses AS (SELECT day, unnest(list_distinct(tokens)) AS word FROM dated)
SELECT today.day AS tweet_day, word, (pos - neg)::INT AS word_sign,
    count(*) FILTER (uses.day = today.day) AS tweet_count,
    count(*) FILTER (uses.day < today.day) AS previous_count,
    (pos - neg) * (tweet_count / today.size - previous_count / yesterday.size) AS contribution
FROM sizes AS today
JOIN sizes AS yesterday ON yesterday.day = today.day - 1
JOIN uses ON uses.day IN (today.day, yesterday.day)
JOIN moods USING (word)
WHERE pos <> neg
GROUP BY today.day, today.size, yesterday.size, word, pos, neg
