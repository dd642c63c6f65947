-- uses: labelled
SELECT date_trunc('hour', created_at) AS hour_start, lang,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral
FROM labelled WHERE created_at IS NOT NULL GROUP BY 1, 2
