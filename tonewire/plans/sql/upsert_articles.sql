-- uses: sightings
SELECT url, source_name, published_at, title, description, content,
    min(fetched_at) OVER address AS first_fetched_at,
    max(fetched_at) OVER address AS last_fetched_at,
    count(*) OVER address AS sightings
FROM sightings WHERE url IS NOT NULL WINDOW address AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, response_no DESC, pos DESC) = 1
