-- uses: term_hits
SELECT term, response_no, pos, density, title FROM term_hits
QUALIFY row_number() OVER (PARTITION BY term ORDER BY density DESC, response_no, pos) = 1
