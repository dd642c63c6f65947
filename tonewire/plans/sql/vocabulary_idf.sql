-- uses: placed_words
SELECT word, count(*) AS occurrences, count(DISTINCT (response_no, pos)) AS document_frequency,
    log10((SELECT count(*) FROM sightings) / document_frequency) AS idf
FROM placed_words GROUP BY word
