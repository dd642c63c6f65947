-- Every delivery with its score and polarity, which are null without tokens.
-- uses: deliveries, moods
SELECT *, CASE sign(score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS polarity
FROM deliveries LEFT JOIN (
    SELECT row_no, coalesce(sum(pos - neg), 0)::BIGINT AS score
    FROM (SELECT row_no, unnest(list_distinct(tokens)) AS word FROM deliveries) LEFT JOIN moods USING (word)
    GROUP BY row_no
) USING (row_no)
