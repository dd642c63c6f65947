-- Each labelled delivery with each distinct hashtag in it.
-- uses: labelled
SELECT DISTINCT row_no, user_id, created_at, score,
    lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS hashtag
FROM labelled
