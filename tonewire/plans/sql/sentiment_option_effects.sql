-- uses: scored
WITH variants AS (
    SELECT row_no, 'strip_urls' AS variant, regexp_extract_all(
        regexp_replace(regexp_replace(text, 'https?://[^\s\x0B]+', ' ', 'g'), '[RT][A-Za-z]+', ' ', 'g'), '[A-Za-z]+'
    ) AS tokens FROM scored
    UNION ALL SELECT row_no, 'keyword', [w FOR w IN regexp_extract_all(text, '[A-Za-z]+') IF w <> 'RT'] FROM scored
    UNION ALL SELECT row_no, 'lowercase', [lower(w) FOR w IN tokens] FROM scored
    UNION ALL SELECT row_no, 'occurrences', tokens FROM scored
), variant_scores AS (
    SELECT row_no, variant, coalesce(sum(pos - neg), 0) AS variant_score
    FROM (
        SELECT row_no, variant, unnest(if(variant = 'occurrences', tokens, list_distinct(tokens))) AS word
        FROM variants
    ) LEFT JOIN moods USING (word) GROUP BY ALL
)
SELECT variant, coalesce(polarity, 'None') AS default_polarity,
    coalesce(CASE sign(variant_score) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' END, 'None')
        AS variant_polarity,
    count(*) AS tweet_count
FROM scored JOIN variants USING (row_no) LEFT JOIN variant_scores USING (row_no, variant)
WHERE length(text) >= 2 GROUP BY ALL
