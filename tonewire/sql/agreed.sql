-- The tweets that have exactly one distinct label.
SELECT tweet_id, min(label) AS label FROM tweet_labels GROUP BY tweet_id HAVING count(DISTINCT label) = 1
