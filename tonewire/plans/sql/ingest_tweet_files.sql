-- uses: tweet_records
SELECT line_no,
    (record ->> '$.id')::BIGINT AS tweet_id,
    make_timestamp(epoch_us(try_strptime(record ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y'))) AS created_at,
    (record ->> '$.user.id')::BIGINT AS user_id,
    record ->> '$.user.screen_name' AS screen_name,
    record ->> '$.lang' AS lang,
    text,
    (record ->> '$.retweeted_status.id')::BIGINT AS retweeted_id,
    (record ->> '$.retweet_count')::BIGINT AS retweet_count
FROM tweet_records WHERE (record ->> '$.id') IS NOT NULL
