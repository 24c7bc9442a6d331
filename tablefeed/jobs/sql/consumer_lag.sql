WITH ${newest},
${commits},
positions AS (
    SELECT table_name, group_name, coalesce(end_offset, -1) AS read_offset, coalesce(done, -1) AS committed_offset,
        put_id IS NULL AS is_new, coalesce(window_end_ms, start_ms) AS position_ms,
        date_trunc('second', make_timestamp(position_ms * 1000)) AS bound, TIMESTAMP '2019-04-25 00:05:00' AS clock
    FROM feed_consumers LEFT JOIN newest USING (table_name, group_name) LEFT JOIN commits USING (table_name, group_name)
)
SELECT table_name, group_name, read_offset, committed_offset,
    greatest(read_offset - committed_offset, 0) AS uncommitted, epoch_ms(clock) - position_ms AS lag_ms,
    count(*) FILTER (scanned_at <= clock AND (scanned_at > bound OR is_new AND scanned_at = bound)) AS unread_scans
FROM positions LEFT JOIN parcel_scans USING (table_name)
GROUP BY ALL
