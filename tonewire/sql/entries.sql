-- The distinct entries of the two word lists.
SELECT 'positive' AS side, trim(line, ' ') AS word FROM positive_lexicon WHERE trim(line, ' ') <> ''
UNION
SELECT 'negative', trim(line, ' ') FROM negative_lexicon WHERE trim(line, ' ') <> ''
