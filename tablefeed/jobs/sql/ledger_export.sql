WITH keyed AS (
    SELECT *, table_name || '|' || group_name || '|' || lpad(end_offset::VARCHAR, 20, '0') AS row_key
    FROM ledger_puts
),
winners AS (
    SELECT *, count(DISTINCT window_start_ms) OVER (PARTITION BY row_key) - 1 AS overwritten_windows
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY put_id DESC) = 1
)
SELECT row_key,
    unnest([
        'startCurrentOffset', 'endCurrentOffset', 'startWindow', 'endWindow', 'startOffset', 'endOffset',
        'lastOffsetCommitted'
    ]) AS qualifier,
    'metadata' AS column_family,
    unnest([
        start_offset, end_offset, window_start_ms, window_end_ms, batch_start_offset, batch_end_offset, committed_offset
    ])::VARCHAR AS cell_value,
    overwritten_windows
FROM winners
