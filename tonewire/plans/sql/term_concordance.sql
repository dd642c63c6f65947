-- uses: sightings, report_terms
SELECT term, response_no, pos, word_no::INT AS word_no,
    coalesce(array_to_string(words[greatest(word_no - 4, 1):word_no], ' '), '') AS words_before,
    coalesce(array_to_string(words[word_no + len(parts) + 1:word_no + len(parts) + 5], ' '), '') AS words_after
FROM (
    SELECT *, unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(parts)] = parts]) AS word_no
    FROM sightings JOIN (SELECT term, string_split(term, ' ') AS parts FROM report_terms)
        ON list_contains(words, parts[1])
)
