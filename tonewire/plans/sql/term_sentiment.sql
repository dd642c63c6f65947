-- uses: labelled, terms
SELECT term,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral,
    avg(score) AS mean_score
FROM terms LEFT JOIN labelled ON contains(clean, term) GROUP BY term
