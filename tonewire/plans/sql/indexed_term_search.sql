-- uses: term_mentions
SELECT term, count(*) AS mentions, count(DISTINCT (response_no, pos)) AS document_frequency
FROM term_mentions GROUP BY term
