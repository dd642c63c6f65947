-- uses: deliveries, entries
WITH phrases AS (
    SELECT DISTINCT side, regexp_extract_all(lower(word), '[a-z]+') AS parts FROM entries
), found AS (
    SELECT row_no, side, parts, word_no - part_no AS first_no, first_no + len(parts) AS end_no
    FROM (SELECT row_no, unnest(range(len(words))) AS word_no, unnest(words) AS word FROM deliveries)
    JOIN (SELECT *, unnest(range(len(parts))) AS part_no, unnest(parts) AS word FROM phrases) USING (word)
    GROUP BY 1, 2, 3, 4 HAVING count(*) = len(parts)
), kept AS (
    SELECT * FROM found m WHERE NOT EXISTS (
        SELECT 1 FROM found o
        WHERE o.row_no = m.row_no AND o.first_no <= m.first_no AND o.end_no >= m.end_no
            AND len(o.parts) > len(m.parts)
    )
)
SELECT row_no,
    count(DISTINCT parts) FILTER (side = 'positive') AS positive_count,
    count(DISTINCT parts) FILTER (side = 'negative') AS negative_count,
    CASE sign(positive_count - negative_count) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END
        AS polarity
FROM deliveries LEFT JOIN kept USING (row_no) WHERE len(words) > 0 GROUP BY row_no
