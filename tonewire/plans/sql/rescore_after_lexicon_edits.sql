-- uses: labelled, entries
WITH final_edits AS (
    SELECT side, trim(word, ' ') AS word, last(added ORDER BY edited_at, edit_no) AS added
    FROM lexicon_edits WHERE side IN ('positive', 'negative') GROUP BY 1, 2
), edited AS (
    (SELECT side, word FROM entries EXCEPT SELECT side, word FROM final_edits)
    UNION SELECT side, word FROM final_edits WHERE added
), rescored AS (
    SELECT row_no, sum(CASE side WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS new_score
    FROM (SELECT row_no, unnest(list_distinct(tokens)) AS word FROM labelled) LEFT JOIN edited USING (word)
    GROUP BY row_no
)
SELECT row_no, tweet_id, polarity AS old_polarity,
    CASE sign(new_score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS new_polarity
FROM labelled JOIN rescored USING (row_no) WHERE sign(score) <> sign(new_score)
