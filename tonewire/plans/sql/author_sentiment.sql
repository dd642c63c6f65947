-- uses: labelled
SELECT user_id, last(author.screen_name ORDER BY row_no) AS screen_name,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral,
    avg(score) AS mean_score,
    count(*) FILTER (polarity <> previous) AS swings
FROM (
    SELECT *, lag(polarity) OVER (PARTITION BY user_id, score = 0 ORDER BY created_at NULLS FIRST, row_no) AS previous
    FROM labelled WHERE user_id IS NOT NULL
) GROUP BY user_id
