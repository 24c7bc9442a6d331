WITH ${records},
marked AS (
    SELECT *, (
        start_offset = end_offset
        AND lag(start_offset) OVER history = start_offset AND lag(end_offset) OVER history = start_offset
    ) IS NOT TRUE AS opens_run
    FROM records
    WINDOW history AS (PARTITION BY table_name, group_name ORDER BY window_start_ms)
),
runs AS (
    SELECT *, count_if(opens_run) OVER (PARTITION BY table_name, group_name ORDER BY window_start_ms) AS run
    FROM marked
)
SELECT table_name, group_name, min(window_start_ms) AS window_start_ms,
    arg_max(window_end_ms, window_start_ms) AS window_end_ms, start_offset, end_offset, count(*) AS window_count
FROM runs
GROUP BY table_name, group_name, run, start_offset, end_offset
