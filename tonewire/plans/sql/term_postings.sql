-- uses: term_hits
SELECT term, count(pos) OVER (PARTITION BY term) AS document_frequency,
    if(pos IS NULL, NULL, row_number() OVER (PARTITION BY term ORDER BY response_no, pos)) AS article_number,
    response_no, pos, frequency, total_words
FROM terms LEFT JOIN term_hits USING (term)
