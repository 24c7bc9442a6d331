WITH feeds(group_name, start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES
        ('billing', epoch_ms(TIMESTAMP '2019-04-18'), 3600, 3600, 300, TIMESTAMP '2019-04-25 00:05:00'),
        ('audit', epoch_ms(TIMESTAMP '2019-04-18'), 86400, 43200, 21600, TIMESTAMP '2019-04-25 00:05:00'),
        ('sample', epoch_ms(TIMESTAMP '2019-04-20 00:30:00'), 600, 3600, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows}
SELECT group_name,
    row_number() OVER (PARTITION BY group_name ORDER BY window_id, modified_at, invoice_id) - 1 AS row_offset,
    window_id, invoice_id
FROM windows JOIN freight_invoices ON modified_at BETWEEN low AND high
