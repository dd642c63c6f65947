-- uses: sightings
SELECT response_no, pos, clean AS clean_text, total_words, if(is_null, NULL, len(words)) AS exact_words
FROM sightings
