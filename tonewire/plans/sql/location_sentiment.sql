-- uses: labelled
SELECT CASE grouping(lang, place) WHEN 0 THEN 'place' WHEN 1 THEN 'lang' ELSE 'all' END AS grain, lang, place,
    count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative,
    count(*) FILTER (score = 0) AS neutral
FROM (SELECT lang, nullif(lower(trim(author.location, ' ')), '') AS place, score FROM labelled)
GROUP BY ROLLUP (lang, place) HAVING count(*) > 0
