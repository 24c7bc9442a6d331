WITH ${launches},
judged AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(table_name, '[A-Za-z_][A-Za-z0-9_]*') IS NOT TRUE THEN 'table_name'
            WHEN regexp_full_match(time_column, '[A-Za-z_][A-Za-z0-9_]*') IS NOT TRUE THEN 'time_column'
            WHEN group_name = '' OR contains(group_name, '|') THEN 'group_name'
            WHEN NOT regexp_full_match(num_partitions, '[0-9]{1,15}') OR ltrim(num_partitions, '0') = ''
                THEN 'num_partitions'
            WHEN (size_s > 0) IS NOT TRUE THEN 'window_size'
            WHEN (jump_s > 0) IS NOT TRUE THEN 'window_jump'
            WHEN delay_s IS NULL THEN 'window_delay'
            WHEN NOT regexp_full_match(start_time, '[0-9]{1,15}') THEN 'start_time'
        END AS bad_option
    FROM launches
),
passing AS (
    SELECT launch_id, group_name, coalesce(try_cast(num_partitions AS BIGINT), 100) AS rows_per_chunk,
        size_s, jump_s, delay_s,
        coalesce(try_cast(start_time AS BIGINT), epoch_ms(date_trunc('millisecond', launched_at))) AS start_ms
    FROM judged
    WHERE bad_option IS NULL
)
SELECT launch_id, bad_option, passing.* EXCLUDE (launch_id)
FROM judged LEFT JOIN passing USING (launch_id)
