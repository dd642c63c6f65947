-- Raw tweet lines with their score and polarity, which are null without tokens.
-- uses: tweet_records, moods
SELECT *, CASE sign(score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS polarity
FROM tweet_records LEFT JOIN (
    SELECT line_no,
        coalesce(sum(pos - neg), 0)::BIGINT AS score,
        string_agg(word, ' ' ORDER BY word) AS all_words,
        string_agg(word, ', ' ORDER BY word) FILTER (pos = 1) AS positive_words,
        string_agg(word, ', ' ORDER BY word) FILTER (neg = 1) AS negative_words
    FROM (SELECT line_no, unnest(list_distinct(tokens)) AS word FROM tweet_records) LEFT JOIN moods USING (word)
    GROUP BY line_no
) USING (line_no)
