-- Every word of every sighting with its 0-based position.
-- uses: sightings
SELECT response_no, pos, unnest(range(len(words)))::INT AS word_no, unnest(words) AS word FROM sightings
