-- uses: deliveries, moods
SELECT row_no, sum(if(negated, -worth, worth))::BIGINT AS score,
    count(*) FILTER (negated AND worth <> 0) AS negated_words,
    CASE sign(score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS polarity
FROM (
    SELECT row_no, coalesce(pos - neg, 0) AS worth,
        count(*) FILTER (word IN ('not', 'no', 'never'))
            OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) > 0 AS negated
    FROM (SELECT row_no, unnest(range(len(words))) AS word_no, unnest(words) AS word FROM deliveries)
    LEFT JOIN moods USING (word)
) GROUP BY row_no
