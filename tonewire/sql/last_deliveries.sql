-- Each tweet once, as last delivered.
-- uses: scored
SELECT * FROM scored QUALIFY row_no = max(row_no) OVER (PARTITION BY tweet_id)
