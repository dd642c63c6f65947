-- uses: word_weights
SELECT url, row_number() OVER (PARTITION BY url ORDER BY round(weight / length, 9) DESC, word)::INT AS place,
    word, weight / length AS tf_idf
FROM word_weights QUALIFY place <= 5
