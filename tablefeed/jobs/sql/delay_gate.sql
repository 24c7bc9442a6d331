WITH feeds AS (
    SELECT *, TIMESTAMP '2019-04-23 12:00:00' AS clock FROM feed_consumers WHERE size_s >= 1 AND jump_s >= 1
),
${windows},
${holding},
due AS (SELECT table_name, group_name, count(*) AS n FROM windows GROUP BY ALL)
SELECT table_name, group_name, coalesce(n, 0) AS due_windows,
    start_ms + 1000 * (coalesce(n, 0) * jump_s + size_s + delay_s) AS next_release_ms,
    count(DISTINCT scan_id) FILTER (inserted_at <= clock AND release_ms <= epoch_ms(clock)) AS released_scans,
    count(DISTINCT scan_id) FILTER (inserted_at <= clock AND release_ms > epoch_ms(clock)) AS waiting_scans
FROM feeds LEFT JOIN due USING (table_name, group_name) LEFT JOIN holding USING (table_name, group_name)
GROUP BY ALL
