-- uses: sightings, deliveries, terms
WITH texts AS (
    SELECT true AS is_news, date_trunc('hour', published_at) AS hour, clean
    FROM sightings WHERE published_at IS NOT NULL
    UNION ALL
    SELECT false, date_trunc('hour', created_at), clean FROM deliveries WHERE created_at IS NOT NULL
), mentions AS (
    SELECT term, hour, count(*) FILTER (is_news) AS articles, count(*) FILTER (NOT is_news) AS posts
    FROM texts JOIN terms ON contains(clean, term) GROUP BY term, hour
), calendar AS (
    SELECT term, unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM texts)) AS hour
    FROM (SELECT term FROM mentions GROUP BY term HAVING sum(articles) > 0 AND sum(posts) > 0)
), series AS (
    SELECT term, hour, coalesce(articles, 0) AS articles, coalesce(posts, 0) AS posts
    FROM calendar LEFT JOIN mentions USING (term, hour)
), shifted AS (
    SELECT term, articles, lag_hours, hour + to_hours(lag_hours) AS hour
    FROM (SELECT *, unnest(range(-24, 25))::INT AS lag_hours FROM series)
)
SELECT term, lag_hours, round(nullif(corr(shifted.articles, series.posts), 'NaN'::DOUBLE), 9) AS correlation
FROM shifted LEFT JOIN series USING (term, hour)
GROUP BY term, lag_hours
