-- The tweets table with UTC times, default tokens, normalized text and lower-case words.
SELECT * REPLACE (
        make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(collected_at)) AS collected_at
    ),
    regexp_extract_all(regexp_replace(coalesce(text, ''), '[RT][A-Za-z]+', ' ', 'g'), '[A-Za-z]+') AS tokens,
    regexp_replace(lower(text), '[^a-z]+', ' ', 'g') AS clean,
    regexp_extract_all(lower(coalesce(text, '')), '[a-z]+') AS words
FROM tweets
