-- uses: sightings, file_articles
SELECT 'tweets' AS input, count(*) AS total_documents FROM tweets
UNION ALL SELECT 'tweet_lines', count(*) FROM tweet_lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
UNION ALL SELECT 'news_responses', count(*) FROM sightings
UNION ALL SELECT 'news_lines', count(*) FROM file_articles
