WITH ${records},
asked AS (
    SELECT table_name, group_name, row_offset FROM held_rows
    UNION
    SELECT table_name, group_name, committed_offset FROM offset_commits
)
SELECT a.*, window_start_ms, window_end_ms, row_offset - start_offset AS position_in_window
FROM asked a
LEFT JOIN records r ON r.table_name = a.table_name AND r.group_name = a.group_name
    AND start_offset < row_offset AND row_offset <= end_offset
QUALIFY row_number() OVER (PARTITION BY a.table_name, a.group_name, row_offset ORDER BY put_id DESC) = 1
