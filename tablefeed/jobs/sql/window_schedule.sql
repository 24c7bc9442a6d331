WITH feeds AS (
    SELECT *, TIMESTAMP '2019-04-25 00:05:00' AS clock FROM feed_consumers WHERE size_s >= 1 AND jump_s >= 1
),
${windows}
SELECT table_name, group_name, window_id, window_start_ms, window_end_ms,
    strftime(low, '%Y-%m-%d %H:%M:%S') AS lower_bound, strftime(high, '%Y-%m-%d %H:%M:%S') AS upper_bound
FROM windows
