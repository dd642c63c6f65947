-- Each sighting with each watched term that it contains.
-- uses: sightings, terms
SELECT term, response_no, pos, fetched_at, published_at, title, total_words,
    len(string_split(clean, term)) - 1 AS frequency,
    frequency / total_words AS density
FROM sightings JOIN terms ON contains(clean, term)
