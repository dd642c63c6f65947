-- uses: scored
SELECT tweet_id, row_no, retweet_count, polarity, count(*) OVER (PARTITION BY tweet_id) AS deliveries
FROM scored QUALIFY row_no = max(row_no) OVER (PARTITION BY tweet_id)
