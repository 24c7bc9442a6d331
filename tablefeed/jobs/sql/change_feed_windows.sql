WITH RECURSIVE runs(run_no, size_s, jump_s, delay_s, clock) AS (
    VALUES
        (1, 21600, 21600, 300, TIMESTAMP '2019-04-21 03:00:00'),
        (2, 600, 300, 300, TIMESTAMP '2019-04-23 12:00:00'),
        (3, 60, 60, 300, TIMESTAMP '2019-04-25 00:05:00')
),
starts(run_no, start_ms) AS (
    SELECT 1, 1555545600555
    UNION ALL
    SELECT run_no + 1,
        list_max(generate_series(start_ms, epoch_ms(clock) - 1000 * (size_s + delay_s), 1000 * jump_s)) + 1000 * size_s
    FROM starts JOIN runs USING (run_no)
),
feeds AS (FROM runs JOIN starts USING (run_no)),
${windows}
SELECT row_number() OVER (
        ORDER BY window_start_ms, read_at, gate_id, vehicle_tag NULLS FIRST, direction NULLS FIRST, axle_kg NULLS FIRST
    ) - 1 AS row_offset,
    run_no, window_start_ms, window_end_ms, gate_id, read_at, vehicle_tag, direction, axle_kg
FROM windows JOIN gate_readings ON read_at BETWEEN low AND high
