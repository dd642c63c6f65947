-- uses: sightings, report_terms
SELECT *, floor(log10(total_documents // nullif(document_frequency, 0)) * 100) / 100 AS idf
FROM (
    SELECT term, (SELECT count(*) FROM sightings) AS total_documents, count(clean) AS document_frequency
    FROM report_terms LEFT JOIN sightings ON contains(clean, term) GROUP BY term
)
