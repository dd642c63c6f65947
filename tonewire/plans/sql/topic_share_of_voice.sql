-- uses: last_sightings
SELECT news_day, topic, count(DISTINCT url) AS article_count, count(DISTINCT source_name) AS outlets,
    article_count / max(day_size) AS day_share
FROM (
    SELECT *, published_at::DATE AS news_day, count(*) OVER (PARTITION BY published_at::DATE) AS day_size
    FROM last_sightings WHERE published_at IS NOT NULL
) JOIN search_terms ON contains(clean, lower(trim(term, ' ')))
WHERE topic IS NOT NULL AND trim(term, ' ') <> '' GROUP BY news_day, topic
