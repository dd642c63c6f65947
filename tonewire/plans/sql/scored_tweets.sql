-- uses: scored
SELECT row_no, tweet_id, len(tokens) AS token_count, len(list_distinct(tokens)) AS distinct_tokens,
    coalesce(positives, '') AS positive_words, coalesce(negatives, '') AS negative_words,
    coalesce(score, 0) AS score, polarity
FROM scored LEFT JOIN (
    SELECT row_no,
        string_agg(word, ' ' ORDER BY word) FILTER (pos = 1) AS positives,
        string_agg(word, ' ' ORDER BY word) FILTER (neg = 1) AS negatives
    FROM (SELECT row_no, unnest(list_distinct(tokens)) AS word FROM scored) JOIN moods USING (word)
    GROUP BY row_no
) USING (row_no)
WHERE length(text) >= 2
