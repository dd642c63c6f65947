-- uses: labelled, entries
WITH asked AS (
    SELECT *, unnest(['positive', 'negative']) AS side
    FROM (SELECT row_no, created_at, unnest(list_distinct(tokens)) AS word FROM labelled)
    WHERE created_at IS NOT NULL
), answered AS (
    SELECT row_no, a.side, coalesce(last(added ORDER BY edited_at, edit_no), count(o.word) > 0) AS is_in
    FROM asked a
    LEFT JOIN entries o ON o.side = a.side AND o.word = a.word
    LEFT JOIN lexicon_edits e
        ON e.side = a.side AND trim(e.word, ' ') = a.word AND epoch_us(edited_at) <= epoch_us(created_at)
    GROUP BY row_no, a.side, a.word
)
SELECT row_no,
    count(*) FILTER (is_in AND side = 'positive') AS positive_count,
    count(*) FILTER (is_in AND side = 'negative') AS negative_count,
    CASE sign(positive_count - negative_count) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END
        AS polarity
FROM answered GROUP BY row_no
