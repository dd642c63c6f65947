-- uses: scored_records
SELECT line_no, (record ->> '$.id')::BIGINT AS tweet_id, score, polarity FROM scored_records WHERE score IS NOT NULL
