WITH matches AS (
    SELECT invoice_id, modified_at, invoices.parcel_id, count(scan_id) OVER (PARTITION BY invoice_id) AS scans,
        scan_id, scanned_at, status
    FROM freight_invoices invoices LEFT JOIN parcel_scans
        ON invoices.parcel_id = parcel_scans.parcel_id
        AND scanned_at BETWEEN modified_at - INTERVAL 24 HOUR AND modified_at
        AND scanned_at >= TIMESTAMP '2019-04-18'
    WHERE modified_at BETWEEN TIMESTAMP '2019-04-18' AND TIMESTAMP '2019-04-25'
)
SELECT * FROM matches
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY scanned_at DESC, scan_id DESC) = 1
