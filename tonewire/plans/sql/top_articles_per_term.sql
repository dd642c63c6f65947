-- uses: term_hits
SELECT term, ranked_by,
    row_number() OVER (
        PARTITION BY term, ranked_by ORDER BY if(ranked_by = 'density', density, frequency) DESC, response_no, pos
    )::INT AS place,
    response_no, pos, frequency, total_words, title
FROM (SELECT *, unnest(['density', 'frequency']) AS ranked_by FROM term_hits) QUALIFY place <= 10
