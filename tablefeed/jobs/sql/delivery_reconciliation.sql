WITH ${records},
${messages},
owed AS (
    SELECT c.table_name, group_name, scan_id, count(*) AS times
    FROM feed_consumers c
    JOIN records USING (table_name, group_name)
    JOIN parcel_scans s ON s.table_name = c.table_name AND scanned_at BETWEEN low AND high
    GROUP BY ALL
),
arrived AS (
    SELECT table_name, group_name, scan_id, count(*) AS times
    FROM feed_consumers JOIN messages USING (topic, table_name)
    WHERE scan_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, group_name, scan_id, coalesce(owed.times, 0) AS expected, coalesce(arrived.times, 0) AS delivered,
    CASE
        WHEN delivered = 0 THEN 'missing' WHEN expected = 0 THEN 'unexpected'
        WHEN delivered < expected THEN 'short' ELSE 'duplicated'
    END AS finding
FROM owed FULL JOIN arrived USING (table_name, group_name, scan_id)
WHERE expected <> delivered
