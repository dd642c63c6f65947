-- Each article address once, as last seen.
-- uses: sightings
SELECT * FROM sightings WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_no DESC, pos DESC) = 1
