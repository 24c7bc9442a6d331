WITH tried AS (
    SELECT table_name, inserted_at, date_trunc('minute', scanned_at) + INTERVAL 1 MINUTE AS last_end,
        unnest([0, 60, 300, 900, 3600, 21600]) AS delay_s
    FROM parcel_scans
    WHERE scanned_at >= TIMESTAMP '2019-04-18' AND scanned_at < TIMESTAMP '2019-04-25'
)
SELECT table_name, delay_s, count(*) AS scans,
    count(*) FILTER (inserted_at > last_end + to_seconds(delay_s)) AS lost_scans, lost_scans / scans AS lost_share
FROM tried
GROUP BY table_name, delay_s
