-- uses: labelled
SELECT token, count(*) FILTER (score > 0) AS positive_tweets, count(*) FILTER (score < 0) AS negative_tweets,
    ((positive_tweets + 1) / (SELECT count(*) + 2 FROM labelled WHERE score > 0))
        / ((negative_tweets + 1) / (SELECT count(*) + 2 FROM labelled WHERE score < 0)) AS lean
FROM (SELECT score, unnest(list_distinct(tokens)) AS token FROM labelled)
WHERE token NOT IN (SELECT word FROM moods) GROUP BY token HAVING positive_tweets + negative_tweets >= 5
