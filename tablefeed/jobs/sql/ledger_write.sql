WITH ${records}
SELECT table_name, group_name, window_start_ms, window_end_ms, start_offset, end_offset, batch_start_offset,
    batch_end_offset, committed_offset, put_id,
    table_name || '|' || group_name || '|' || lpad(end_offset::VARCHAR, 20, '0') AS ledger_key
FROM records
