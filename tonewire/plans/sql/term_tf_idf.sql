-- uses: term_hits
SELECT *, relative_frequency * idf AS tf_idf
FROM (
    SELECT term, response_no, pos, density AS relative_frequency,
        floor(log10((SELECT count(*) FROM sightings) // count(*) OVER (PARTITION BY term)) * 100) / 100 AS idf
    FROM term_hits
)
