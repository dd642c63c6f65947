-- uses: sightings, tweet_links
SELECT url, published_at, row_no, polarity
FROM (SELECT DISTINCT url, published_at FROM sightings) JOIN tweet_links USING (url)
WHERE created_at >= published_at AND created_at < published_at + INTERVAL 24 HOURS
