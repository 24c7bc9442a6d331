WITH RECURSIVE ${week_by_minute},
counted AS (
    SELECT table_name, window_id, (sum(count(*)) OVER so_far - count(*) - 1)::BIGINT AS after,
        (sum(count(*)) OVER so_far - 1)::BIGINT AS upto
    FROM windows JOIN parcel_scans ON scanned_at BETWEEN low AND high
    GROUP BY table_name, window_id
    WINDOW so_far AS (PARTITION BY table_name ORDER BY window_id)
),
-- The batch that each window would open, were it the first of one.
opened AS (
    SELECT f.table_name, f.window_id AS first_window, greatest(f.window_id, l.window_id) AS last_window,
        f.after AS start_offset, greatest(f.upto, l.upto) AS end_offset
    FROM counted f ASOF LEFT JOIN counted l ON l.table_name = f.table_name AND f.after + 100 >= l.upto
),
batches AS (
    SELECT 0::BIGINT AS batch_no, * FROM opened WHERE start_offset = -1
    UNION ALL
    SELECT batch_no + 1, o.* FROM batches b JOIN opened o ON o.table_name = b.table_name AND o.start_offset = b.end_offset
)
SELECT table_name, batch_no, first_window, last_window, start_offset, end_offset
FROM batches
