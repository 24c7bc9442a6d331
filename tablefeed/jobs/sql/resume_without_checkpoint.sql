WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2019-04-18'), 5400, 3600, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows}
SELECT row_number() OVER (ORDER BY window_id, modified_at, invoice_id) - 1 AS row_offset, window_id, invoice_id,
    if(high + to_seconds(delay_s) <= TIMESTAMP '2019-04-21 12:00:00', TIMESTAMP '2019-04-21 12:00:00', clock) AS sent_at
FROM windows JOIN freight_invoices ON modified_at BETWEEN low AND high
