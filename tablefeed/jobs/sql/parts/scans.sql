-- The parcel scans with their JSON.
scans AS (
    SELECT *, '{' || concat_ws(',',
        '"scan_id":' || scan_id,
        '"table_name":' || to_json(table_name),
        '"scanned_at":' || strftime(scanned_at, '"%Y-%m-%d %H:%M:%S.%f"'),
        '"inserted_at":' || strftime(inserted_at, '"%Y-%m-%d %H:%M:%S.%f"'),
        '"parcel_id":' || parcel_id,
        '"status":' || to_json(status),
        '"weight_kg":' || weight_kg,
        '"note":' || to_json(note)
    ) || '}' AS value
    FROM parcel_scans
)
