WITH ${records}
SELECT r.table_name, r.group_name, window_start_ms, commit_seq,
    epoch_us(committed_at) - epoch_us(written_at) AS wait_us, epoch_us(committed_at) - 1000 * window_end_ms AS age_us
FROM records r
LEFT JOIN offset_commits c
    ON c.table_name = r.table_name AND c.group_name = r.group_name AND c.committed_offset >= r.end_offset
WHERE end_offset > start_offset
QUALIFY row_number() OVER (PARTITION BY put_id ORDER BY commit_seq) = 1
