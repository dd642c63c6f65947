-- uses: last_sightings, labelled, report_terms
SELECT url, h.term,
    count(*) FILTER (created_at < published_at) AS tweets_before,
    count(*) FILTER (created_at >= published_at) AS tweets_after,
    avg(score) FILTER (created_at < published_at) AS score_before,
    avg(score) FILTER (created_at >= published_at) AS score_after
FROM (
    SELECT url, term, published_at
    FROM last_sightings JOIN report_terms ON contains(regexp_replace(lower(title), '[^a-z]+', ' ', 'g'), term)
    WHERE published_at IS NOT NULL
) h LEFT JOIN (SELECT term, created_at, score FROM labelled JOIN report_terms ON contains(clean, term)) t
    ON t.term = h.term
    AND created_at >= published_at - INTERVAL 6 HOURS AND created_at < published_at + INTERVAL 6 HOURS
GROUP BY url, h.term
