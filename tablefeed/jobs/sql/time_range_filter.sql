SELECT *
FROM parcel_scans
WHERE scanned_at BETWEEN TIMESTAMP '2019-04-20' AND TIMESTAMP '2019-04-22'
