-- uses: term_hits
WITH holders AS (SELECT term, response_no, pos, count(*) OVER (PARTITION BY term) AS holding FROM term_hits)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS together, a.holding AS articles_a, b.holding AS articles_b,
    count(*) * (SELECT count(*) FROM sightings) / (a.holding * b.holding) AS lift
FROM holders a JOIN holders b USING (response_no, pos) WHERE a.term < b.term
GROUP BY a.term, b.term, a.holding, b.holding
