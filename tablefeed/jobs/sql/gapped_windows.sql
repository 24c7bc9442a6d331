WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2019-04-18 00:15:00'), 900, 3600, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows}
SELECT window_id, gate_readings.*
FROM windows JOIN gate_readings ON read_at BETWEEN low AND high
