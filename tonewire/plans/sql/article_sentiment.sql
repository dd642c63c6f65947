-- uses: sightings, moods
WITH counts AS (
    SELECT response_no, w.pos, count(*) FILTER (m.pos = 1) AS positives, count(*) FILTER (neg = 1) AS negatives,
        sum(coalesce(m.pos - neg, 0)) FILTER (list_contains(title_words, word)) AS title_score
    FROM (
        SELECT response_no, pos, regexp_extract_all(lower(title), '[a-z]+') AS title_words,
            unnest(list_distinct(words)) AS word
        FROM sightings
    ) w LEFT JOIN moods m USING (word) GROUP BY ALL
)
SELECT response_no, pos, coalesce(positives, 0) AS positive_count, coalesce(negatives, 0) AS negative_count,
    CASE sign(positives - negatives) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END
        AS polarity,
    CASE sign(title_score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END AS title_polarity
FROM sightings LEFT JOIN counts USING (response_no, pos) WHERE NOT is_null
