-- uses: sightings, terms
SELECT *, log10(total_documents / nullif(document_frequency, 0)) AS idf
FROM (
    SELECT term, (SELECT count(*) FROM sightings) AS total_documents, count(spaced) AS document_frequency,
        coalesce(sum(len(regexp_extract_all(spaced, '\b' || regexp_escape(term) || '\b'))), 0)::BIGINT AS occurrences
    FROM terms LEFT JOIN (SELECT ' ' || array_to_string(words, ' ') || ' ' AS spaced FROM sightings)
        ON contains(spaced, ' ' || term || ' ')
    GROUP BY term
)
