WITH writes AS (
    SELECT row_key, version_ms, string_split(row_key, '|') AS parts, [
        any_value(cell_value) FILTER (qualifier = 'startCurrentOffset'),
        any_value(cell_value) FILTER (qualifier = 'endCurrentOffset'),
        any_value(cell_value) FILTER (qualifier = 'startWindow'),
        any_value(cell_value) FILTER (qualifier = 'endWindow'),
        any_value(cell_value) FILTER (qualifier = 'startOffset'),
        any_value(cell_value) FILTER (qualifier = 'endOffset'),
        any_value(cell_value) FILTER (qualifier = 'lastOffsetCommitted')
    ] AS texts
    FROM ledger_cells
    GROUP BY row_key, version_ms
),
judged AS (
    SELECT row_key, version_ms,
        CASE
            WHEN len(parts) <> 3 OR list_contains(parts, '') THEN 'bad_key'
            WHEN list_count(texts) < 7 THEN 'incomplete'
            WHEN len(list_filter(texts, lambda t: regexp_full_match(t, '-?[0-9]{1,18}'))) < 7 THEN 'bad_number'
            WHEN parts[3] <> lpad(texts[2], 20, '0') THEN 'key_mismatch'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', parts, NULL) AS names,
        if(verdict = 'ok', try_cast(texts AS BIGINT[]), NULL) AS numbers
    FROM writes
)
SELECT row_key, version_ms, verdict, names[1] AS table_name, names[2] AS group_name, numbers[1] AS start_offset,
    numbers[2] AS end_offset, numbers[3] AS window_start_ms, numbers[4] AS window_end_ms,
    numbers[5] AS batch_start_offset, numbers[6] AS batch_end_offset, numbers[7] AS committed_offset
FROM judged
