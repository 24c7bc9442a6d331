WITH RECURSIVE ${records},
chain AS (
    SELECT table_name, group_name, jump_s, 0::BIGINT AS links, -1::BIGINT AS safe_offset, start_ms AS next_start_ms
    FROM feed_consumers
    WHERE jump_s >= 1
    UNION ALL
    SELECT table_name, group_name, jump_s, links + 1, end_offset, next_start_ms + 1000::BIGINT * jump_s
    FROM chain JOIN records USING (table_name, group_name)
    WHERE window_start_ms = next_start_ms AND start_offset = safe_offset AND end_offset >= start_offset
)
SELECT table_name, group_name, links AS chain_windows, safe_offset, next_start_ms,
    coalesce(stored, 0) - links AS stray_records
FROM chain
LEFT JOIN (SELECT table_name, group_name, count(*) AS stored FROM records GROUP BY ALL) USING (table_name, group_name)
QUALIFY row_number() OVER (PARTITION BY table_name, group_name ORDER BY links DESC) = 1
