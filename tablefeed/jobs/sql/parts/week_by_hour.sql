feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2019-04-18'), 3600, 3600, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows}
