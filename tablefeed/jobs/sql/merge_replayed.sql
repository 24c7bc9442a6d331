WITH ${records},
${commits},
${scans},
${reread},
replayed AS (
    SELECT table_name, group_name, row_offset, scan_id, value
    FROM reread LEFT JOIN commits USING (table_name, group_name)
    WHERE row_offset <= end_offset AND row_offset > coalesce(done, -1)
    QUALIFY row_number() OVER (PARTITION BY table_name, group_name, row_offset ORDER BY put_id DESC) = 1
)
SELECT table_name, group_name, row_offset,
    CASE WHEN payload IS NULL THEN 'replayed' WHEN scan_id IS NULL THEN 'held' ELSE 'both' END AS origin,
    list_transform([(${json_body}) -> 'scan_id'], ${json_integer})[1] AS held_scan_id,
    scan_id AS replayed_scan_id, coalesce(payload, value) AS value
FROM held_rows FULL JOIN replayed USING (table_name, group_name, row_offset)
