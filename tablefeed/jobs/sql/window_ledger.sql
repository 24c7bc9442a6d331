WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (1555545600555, 60, 60, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows},
counted AS (
    SELECT window_id, window_start_ms, window_end_ms, count(scan_id) AS row_count
    FROM windows LEFT JOIN parcel_scans ON scanned_at BETWEEN low AND high
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER so_far - row_count - 1)::BIGINT AS start_offset,
    (sum(row_count) OVER so_far - 1)::BIGINT AS end_offset
FROM counted
WINDOW so_far AS (ORDER BY window_id)
