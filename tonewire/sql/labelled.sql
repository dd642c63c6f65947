-- The deliveries that have a token.
-- uses: scored
SELECT * FROM scored WHERE score IS NOT NULL
