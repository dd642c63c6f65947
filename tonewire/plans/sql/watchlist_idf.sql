-- uses: term_hits
SELECT *, (total_documents // nullif(document_frequency, 0))::DOUBLE AS ratio, floor(log10(ratio) * 100) / 100 AS idf
FROM (
    SELECT term, term_pos, (SELECT count(*) FROM sightings) AS total_documents, count(pos) AS document_frequency
    FROM terms LEFT JOIN term_hits USING (term) GROUP BY term, term_pos
)
