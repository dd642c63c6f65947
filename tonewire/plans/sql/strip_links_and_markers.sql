SELECT row_no,
    CASE WHEN text IS NOT NULL THEN coalesce(array_to_string([w FOR w IN runs IF w <> 'RT'], ' '), '') END
        AS clean_text,
    len(regexp_extract_all(text, 'https?://[^\s\x0B]+')) AS link_count,
    list_contains(runs, 'RT') AS had_marker
FROM (
    SELECT *, regexp_extract_all(regexp_replace(text, 'https?://[^\s\x0B]+', ' ', 'g'), '[A-Za-z]+') AS runs
    FROM tweets
)
