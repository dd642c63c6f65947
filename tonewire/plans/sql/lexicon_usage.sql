-- uses: labelled, entries
SELECT side, word, count(row_no) AS occurrences, count(DISTINCT row_no) AS tweet_count,
    count(DISTINCT row_no) FILTER (score IN (0, if(side = 'positive', 1, -1))) AS decisive_tweets
FROM entries LEFT JOIN (SELECT row_no, score, unnest(tokens) AS word FROM labelled) USING (word)
GROUP BY side, word
