WITH ${launches}
SELECT launch_id,
    CASE
        WHEN l.size_s IS NULL OR l.jump_s IS NULL OR l.delay_s IS NULL THEN 'unreadable'
        WHEN l.size_s <> c.size_s OR l.jump_s <> c.jump_s THEN 'refused'
        WHEN l.delay_s <> c.delay_s THEN 'delay_changed'
        ELSE 'ok'
    END AS verdict,
    count(put_id) > 0 AS start_ignored, coalesce(max(end_offset), -1) AS saved_offset
FROM launches l
JOIN feed_consumers c USING (table_name, group_name)
LEFT JOIN ledger_puts p ON p.table_name = l.table_name AND p.group_name = l.group_name AND written_at < launched_at
GROUP BY ALL
