WITH ${newest}
SELECT table_name, group_name, coalesce(end_offset, -1) AS end_offset,
    coalesce(batch_start_offset, -1) AS batch_start_offset, coalesce(batch_end_offset, -1) AS batch_end_offset,
    coalesce(committed_offset, -1) AS committed_offset, coalesce(window_end_ms, start_ms) AS read_until_ms,
    put_id IS NULL AS is_new
FROM feed_consumers LEFT JOIN newest USING (table_name, group_name)
