-- uses: deliveries
SELECT row_no, token, count(*) AS n
FROM (SELECT row_no, unnest(tokens) AS token FROM deliveries WHERE length(text) >= 2) GROUP BY ALL
