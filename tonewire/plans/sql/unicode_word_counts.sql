SELECT lang, word, count(*) AS occurrences, count(DISTINCT row_no) AS tweet_count,
    regexp_full_match(word, '[a-z]+') AS is_ascii
FROM (SELECT row_no, lang, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word FROM tweets)
GROUP BY lang, word
