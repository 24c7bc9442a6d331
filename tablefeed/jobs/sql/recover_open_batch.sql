WITH ${records},
${commits},
${scans},
${reread},
wanted AS (
    SELECT table_name, group_name, greatest(coalesce(start_offset, -1), coalesce(done, -1)) AS after, end_offset AS upto
    FROM batch_ranges LEFT JOIN commits USING (table_name, group_name)
    QUALIFY row_number() OVER (PARTITION BY table_name, group_name ORDER BY batch_no DESC) = 1
),
candidates AS (
    SELECT table_name, group_name, row_offset, 'held' AS origin, NULL::BIGINT AS scan_id, payload AS value, 0 AS put_id
    FROM held_rows
    UNION ALL
    SELECT table_name, group_name, row_offset, 'replayed', scan_id, value, put_id FROM reread WHERE intact
)
SELECT table_name, group_name, row_offset, origin, scan_id, value
FROM candidates JOIN wanted USING (table_name, group_name)
WHERE row_offset > after AND row_offset <= upto
QUALIFY row_number() OVER (PARTITION BY table_name, group_name, row_offset ORDER BY origin, put_id DESC) = 1
