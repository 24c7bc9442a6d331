-- The due windows of each row of "feeds": start_ms, size_s, jump_s, delay_s and clock.
windows AS (
    SELECT *,
        date_trunc('second', make_timestamp(window_start_ms * 1000)) AS low,
        date_trunc('second', make_timestamp(window_end_ms * 1000)) AS high
    FROM (
        SELECT *, (window_start_ms - start_ms) // (1000::BIGINT * jump_s) AS window_id,
            window_start_ms + 1000::BIGINT * size_s AS window_end_ms
        FROM (
            SELECT *, unnest(generate_series(
                start_ms, epoch_ms(clock) - 1000 * (size_s::BIGINT + delay_s), 1000::BIGINT * jump_s
            )) AS window_start_ms
            FROM feeds
        )
    )
)
