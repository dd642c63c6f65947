WITH measured AS (
    SELECT term, doc_id, len(string_split(clean, term)) - 1 AS frequency,
        len(regexp_extract_all(clean, '[a-z]+')) + regexp_matches(clean, '^ [a-z]')::INT AS total_words,
        count(doc_id) OVER (PARTITION BY term) AS document_frequency
    FROM (SELECT unnest(['the', 'of the', 'anan', 'worthless', 'license', 'canada']) AS term)
    LEFT JOIN (SELECT doc_id, regexp_replace(lower(text), '[^a-z]+', ' ', 'g') AS clean FROM documents)
        ON contains(clean, term)
)
SELECT term, document_frequency,
    floor(log10((SELECT count(*) FROM documents) // nullif(document_frequency, 0)) * 100) / 100 AS idf,
    doc_id AS top_doc_id, frequency, total_words
FROM measured QUALIFY row_number() OVER (PARTITION BY term ORDER BY frequency / total_words DESC, doc_id) = 1
