WITH feeds(topic, start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES
        ('freight_invoices', epoch_ms(TIMESTAMP '2019-04-18'), 3600, 3600, 300, TIMESTAMP '2019-04-25 00:05:00'),
        ('gate_readings', epoch_ms(TIMESTAMP '2019-04-18'), 60, 60, 300, TIMESTAMP '2019-04-25 00:05:00'),
        ('orders', epoch_ms(TIMESTAMP '1995-01-01'), 86400, 86400, 300, TIMESTAMP '2001-08-03 00:05:00')
),
${windows},
${invoices},
${readings},
sent AS (
    SELECT topic, window_id, invoice_id AS row_id, modified_at AS row_time, 0 AS tie,
        '{' || array_to_string(pairs, ',') || '}' AS value
    FROM windows JOIN invoices ON modified_at BETWEEN low AND high
    WHERE topic = 'freight_invoices'
    UNION ALL
    SELECT topic, window_id, gate_id, read_at,
        rank() OVER (ORDER BY vehicle_tag NULLS FIRST, direction NULLS FIRST, axle_kg NULLS FIRST), value
    FROM windows JOIN readings ON read_at BETWEEN low AND high
    WHERE topic = 'gate_readings'
    UNION ALL
    SELECT topic, window_id, o_orderkey, o_orderdate, 0, '{' || concat_ws(',',
        '"o_orderkey":' || o_orderkey,
        '"o_custkey":' || o_custkey,
        '"o_orderstatus":' || to_json(o_orderstatus),
        '"o_totalprice":' || list_transform([o_totalprice], ${float_text})[1],
        '"o_orderdate":' || strftime(o_orderdate, '"%Y-%m-%d %H:%M:%S.%f"'),
        '"o_orderpriority":' || to_json(o_orderpriority)
    ) || '}'
    FROM windows JOIN orders ON o_orderdate BETWEEN low AND high
    WHERE topic = 'orders'
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY window_id, row_time, row_id, tie) - 1 AS row_offset,
    window_id, row_id, row_time, value
FROM sent
