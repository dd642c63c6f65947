-- uses: moods
SELECT row_no, coalesce(positives, 0) AS positive_count, coalesce(negatives, 0) AS negative_count,
    CASE sign(positives - negatives) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END
        AS polarity
FROM tweets LEFT JOIN (
    SELECT row_no, count(*) FILTER (pos = 1) AS positives, count(*) FILTER (neg = 1) AS negatives
    FROM (
        SELECT row_no,
            unnest(regexp_extract_all(regexp_replace(text, 'https?://[^\s\x0B]+', ' ', 'g'), '[A-Za-z]+')) AS run
        FROM tweets
    ) LEFT JOIN moods ON word = lower(run)
    WHERE run <> 'RT' GROUP BY row_no
) USING (row_no)
WHERE length(text) >= 2
