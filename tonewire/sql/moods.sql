-- Each lexicon word, with 1 or 0 for each side.
-- uses: entries
SELECT word, count(*) FILTER (side = 'positive') AS pos, count(*) FILTER (side = 'negative') AS neg
FROM entries GROUP BY word
