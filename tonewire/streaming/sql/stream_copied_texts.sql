-- uses: deliveries
SELECT wording, date_trunc('hour', created_at) AS hour_start,
    count(DISTINCT user_id) FILTER (is_timely) AS accounts,
    count(DISTINCT tweet_id) FILTER (is_timely) AS tweet_count,
    min(created_at) FILTER (is_timely) AS first_at,
    count(*) FILTER (NOT is_timely) AS late_rows
FROM (
    SELECT *, coalesce(collected_at <= created_at + INTERVAL 1 HOUR, false) AS is_timely,
        array_to_string(regexp_extract_all(
            regexp_replace(regexp_replace(text, '^RT @[A-Za-z0-9_]+:', ' '), 'https?://[^\s\x0B]+', ' ', 'g'),
            '[^\s\x0B]+'
        ), ' ') AS wording
    FROM deliveries
)
WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND wording <> ''
GROUP BY ALL HAVING accounts >= 3
