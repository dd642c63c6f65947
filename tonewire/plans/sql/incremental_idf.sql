-- uses: term_hits
WITH counts AS (
    SELECT load_day, term,
        (SELECT count(*) FROM sightings s WHERE s.fetched_at::DATE <= load_day) AS total_documents,
        (SELECT count(*) FROM term_hits h WHERE h.term = g.term AND h.fetched_at::DATE <= load_day)
            AS document_frequency
    FROM (
        SELECT term,
            unnest((SELECT list_distinct(list(make_timestamp(epoch_us(fetched_at))::DATE)) FROM news_responses))
                AS load_day
        FROM terms
    ) g
)
SELECT *, floor(log10(total_documents // nullif(document_frequency, 0)) * 100) / 100 AS idf FROM counts
