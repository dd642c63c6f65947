-- uses: labelled, terms
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT term, date_trunc('hour', created_at) AS hour_start, count(*) AS n, sum(sign(score))::BIGINT AS s,
        row_number() OVER (PARTITION BY term ORDER BY hour_start) AS step
    FROM labelled JOIN terms ON contains(clean, term) WHERE created_at IS NOT NULL GROUP BY term, hour_start
), walked AS (
    SELECT term, 0::BIGINT AS step, NULL::TIMESTAMP AS hour_start, NULL::TIMESTAMP AS period_start, 0 AS age,
        0::BIGINT AS total_n, 0::BIGINT AS total_s, NULL::DOUBLE AS baseline, 0::DOUBLE AS up, 0::DOUBLE AS down,
        true AS is_change
    FROM terms
    UNION ALL
    SELECT term, step, hour_start, period_start, age + 1, total_n + n, total_s + s, baseline, new_up, new_down,
        round(greatest(new_up, new_down), 9) >= 4
    FROM (
        SELECT *, CASE WHEN age >= 24 THEN total_s / total_n END AS baseline, (s - n * baseline) / sqrt(n) AS z,
            greatest(0, up + z - 0.5) AS new_up, greatest(0, down - z - 0.5) AS new_down
        FROM (
            SELECT hours.*, up, down, if(is_change, hours.hour_start, period_start) AS period_start,
                if(is_change, 0, age) AS age, if(is_change, 0, total_n) AS total_n, if(is_change, 0, total_s) AS total_s
            FROM walked JOIN hours ON hours.term = walked.term AND hours.step = walked.step + 1
        )
    )
)
SELECT term, hour_start, if(up >= down, 'up', 'down') AS direction, greatest(up, down) AS strength, baseline,
    period_start
FROM walked WHERE is_change AND step > 0
