-- uses: sightings, deliveries, terms
WITH texts AS (
    SELECT *, count(*) FILTER (is_news) OVER day AS day_articles, count(*) FILTER (NOT is_news) OVER day AS day_tweets
    FROM (
        SELECT true AS is_news, published_at::DATE AS mention_day, clean FROM sightings
        UNION ALL SELECT false, created_at::DATE, clean FROM deliveries
    ) WHERE mention_day IS NOT NULL WINDOW day AS (PARTITION BY mention_day)
)
SELECT term, mention_day, count(*) FILTER (is_news) AS article_count, count(*) FILTER (NOT is_news) AS tweet_count,
    article_count / nullif(max(day_articles), 0) AS article_share,
    tweet_count / nullif(max(day_tweets), 0) AS tweet_share
FROM texts JOIN terms ON contains(clean, term) GROUP BY term, mention_day
