-- Each place at which consecutive words of a sighting spell a watched term.
-- uses: placed_words, terms
SELECT term, response_no, pos, word_no - part_no AS word_no, length
FROM placed_words JOIN (
    SELECT term, len(parts) AS length, unnest(range(len(parts))) AS part_no, unnest(parts) AS word
    FROM (SELECT term, string_split(term, ' ') AS parts FROM terms)
) USING (word)
GROUP BY ALL HAVING count(*) = length
