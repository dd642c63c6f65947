-- uses: placed_words
SELECT word, response_no, pos, count(*) AS frequency, string_agg(word_no, ',' ORDER BY word_no) AS word_positions
FROM placed_words GROUP BY ALL
