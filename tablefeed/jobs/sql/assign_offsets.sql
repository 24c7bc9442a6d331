WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2019-04-18'), 86400, 86400, 0, TIMESTAMP '2019-04-25')
),
${windows}
SELECT 4294967290 + row_number() OVER (
        ORDER BY window_id, read_at, gate_id, vehicle_tag NULLS FIRST, direction NULLS FIRST, axle_kg NULLS FIRST
    ) AS row_offset,
    window_id, gate_readings.*
FROM windows JOIN gate_readings ON read_at BETWEEN low AND high
