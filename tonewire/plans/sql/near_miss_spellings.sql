-- uses: last_deliveries, last_sightings, entries, terms
WITH listed AS (
    SELECT lower(word) AS entry FROM entries UNION SELECT term FROM terms
), held AS (
    SELECT word, count(*) FILTER (is_tweet) AS tweet_count, count(*) FILTER (NOT is_tweet) AS article_count
    FROM (
        SELECT true AS is_tweet, unnest(list_distinct(words)) AS word FROM last_deliveries
        UNION ALL
        SELECT false, unnest(list_distinct(words)) FROM last_sightings
    ) GROUP BY word
)
-- One error leaves the first two or the last two of five letters as they are.
SELECT DISTINCT entry, word, tweet_count, article_count, word IN (FROM listed) AS is_listed
FROM (SELECT *, unnest(['<' || left(entry, 2), '>' || right(entry, 2)]) AS edge FROM listed)
JOIN (SELECT *, unnest(['<' || left(word, 2), '>' || right(word, 2)]) AS edge FROM held) USING (edge)
WHERE regexp_full_match(entry, '[a-z]{5,}') AND abs(length(entry) - length(word)) <= 1
    AND damerau_levenshtein(entry, word) = 1
