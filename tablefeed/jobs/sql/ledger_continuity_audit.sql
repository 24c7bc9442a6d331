WITH ${records}
SELECT table_name, group_name, window_start_ms,
    start_offset - lag(end_offset, 1, -1) OVER history AS offset_gap,
    window_start_ms - coalesce(lag(window_start_ms) OVER history + 1000::BIGINT * jump_s, start_ms) AS time_gap_ms
FROM records LEFT JOIN feed_consumers USING (table_name, group_name)
WINDOW history AS (PARTITION BY table_name, group_name ORDER BY window_start_ms)
QUALIFY offset_gap <> 0 OR time_gap_ms <> 0
