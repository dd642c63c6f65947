-- The distinct watched terms.
SELECT lower(trim(term, ' ')) AS term, min(term_pos) AS term_pos FROM search_terms
WHERE trim(term, ' ') <> '' GROUP BY 1
