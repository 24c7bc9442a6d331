WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2019-04-18'), 60, 60, 300, TIMESTAMP '2019-04-25')
),
${windows},
${readings}
SELECT window_id, readings.*
FROM windows JOIN readings ON read_at BETWEEN low AND high
