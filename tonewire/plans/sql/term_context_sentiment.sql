-- uses: term_mentions, moods
SELECT term, count(DISTINCT (response_no, c.pos, mention_no)) AS mentions,
    count(*) FILTER (m.pos = 1) AS positive_hits, count(*) FILTER (m.neg = 1) AS negative_hits,
    (positive_hits - negative_hits) / mentions AS tone
FROM (
    SELECT term, response_no, pos, word_no AS mention_no,
        unnest(range(word_no - 5, word_no) || range(word_no + length, word_no + length + 5)) AS word_no
    FROM term_mentions
) c LEFT JOIN placed_words USING (response_no, pos, word_no) LEFT JOIN moods m USING (word)
GROUP BY term
