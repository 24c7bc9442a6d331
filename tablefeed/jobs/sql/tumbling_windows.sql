WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '1995-01-01'), 86400, 86400, 300, TIMESTAMP '2001-08-03 00:05:00')
),
${windows}
SELECT window_id, o_orderkey, o_orderdate, o_orderdate < high AS in_half_open
FROM windows JOIN orders ON o_orderdate BETWEEN low AND high
