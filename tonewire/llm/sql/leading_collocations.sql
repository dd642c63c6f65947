-- Each language's 2000 phrases of two or three words that hold together most, without those nested in a longer one.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), phrases AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces), range(1, 4) AS sizes(size)
    WHERE place + size - 1 <= len(words) GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM phrases WHERE len(words) > 1 AND f >= 10
), holders AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS longer FROM candidates WHERE len(words) = 3
), scored AS (
    SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cut
    JOIN phrases AS head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN phrases AS tail ON tail.lang = cut.lang AND tail.words = cut.words[k + 1:]
    WHERE NOT EXISTS (FROM holders WHERE lang = cut.lang AND words = cut.words AND 100 * longer >= 50 * a)
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
