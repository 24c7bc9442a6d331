WITH ${records},
${commits},
${scans},
${reread}
SELECT table_name, group_name, window_start_ms, row_offset, scan_id, intact, value
FROM reread LEFT JOIN commits USING (table_name, group_name)
WHERE end_offset > start_offset AND end_offset > coalesce(done, -1) AND row_offset > coalesce(done, -1)
