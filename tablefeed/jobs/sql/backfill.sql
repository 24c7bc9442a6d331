WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (epoch_ms(TIMESTAMP '2024-01-01'), 3600, 3600, 300, TIMESTAMP '2024-01-31 00:05:00')
),
${windows}
SELECT row_number() OVER (
        ORDER BY window_id, ts, event_id, user_id NULLS FIRST, event_type NULLS FIRST, e.value NULLS FIRST,
            props NULLS FIRST
    ) - 1 AS row_offset,
    window_id, event_id, ts,
    '{' || concat_ws(',',
        '"event_id":' || event_id,
        '"ts":' || strftime(ts, '"%Y-%m-%d %H:%M:%S.%f"'),
        '"user_id":' || user_id,
        '"event_type":' || to_json(event_type),
        '"value":' || list_transform([e.value], ${float_text})[1],
        '"props":' || to_json(props)
    ) || '}' AS value
FROM windows JOIN events e ON ts BETWEEN low AND high
