-- uses: sightings
SELECT response_no, pos,
    nullif(content, '') AS content, nullif(description, '') AS description, nullif(title, '') AS title
FROM sightings WHERE NOT is_null
