WITH ${holding},
held AS (
    SELECT table_name, group_name, scan_id,
        count_if(release_ms <= epoch_ms(TIMESTAMP '2019-04-25 00:05:00'))::BIGINT AS sends
    FROM holding
    GROUP BY ALL
),
fates AS (
    SELECT table_name, group_name, sends,
        CASE
            WHEN scan_id IS NULL THEN NULL
            WHEN scanned_at IS NULL THEN 'no_time'
            WHEN scanned_at < date_trunc('second', make_timestamp(start_ms * 1000)) THEN 'before_start'
            WHEN sends = 1 THEN 'sent_once'
            WHEN sends > 1 THEN 'sent_repeatedly'
            WHEN sends = 0 THEN 'waiting'
            ELSE 'in_gap'
        END AS fate
    FROM feed_consumers
    LEFT JOIN parcel_scans USING (table_name)
    LEFT JOIN held USING (table_name, group_name, scan_id)
    WHERE size_s >= 1 AND jump_s >= 1
)
SELECT table_name, group_name, count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'before_start') AS before_start, count(*) FILTER (fate = 'sent_once') AS sent_once,
    count(*) FILTER (fate = 'sent_repeatedly') AS sent_repeatedly, count(*) FILTER (fate = 'waiting') AS waiting,
    count(*) FILTER (fate = 'in_gap') AS in_gap, coalesce(sum(sends), 0)::BIGINT AS messages
FROM fates
GROUP BY ALL
