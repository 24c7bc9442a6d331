WITH ${records},
batches AS (
    SELECT DISTINCT table_name, group_name, batch_no, coalesce(start_offset, -1) AS after, end_offset AS upto
    FROM batch_ranges
),
shares AS (
    SELECT table_name, group_name, batch_no, window_start_ms, end_offset > upto AS splits,
        least(upto, end_offset) - greatest(after, start_offset) AS shared
    FROM batches JOIN records USING (table_name, group_name)
    WHERE shared > 0
)
SELECT table_name, group_name, batch_no, count(shared) AS window_count, min(window_start_ms) AS first_window_ms,
    max(window_start_ms) AS last_window_ms, coalesce(sum(shared), 0)::BIGINT AS shared_offsets,
    coalesce(bool_or(splits), false) AS splits_window
FROM batches LEFT JOIN shares USING (table_name, group_name, batch_no)
GROUP BY ALL
