-- Each labelled delivery with each distinct address in it.
-- uses: labelled
SELECT row_no, created_at, score, polarity,
    unnest(list_distinct(regexp_extract_all(text, 'https?://[^\s\x0B]+'))) AS url
FROM labelled
