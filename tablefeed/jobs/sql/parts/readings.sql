-- The gate readings with their JSON.
readings AS (
    SELECT *, '{' || concat_ws(',',
        '"gate_id":' || gate_id,
        '"read_at":' || strftime(read_at, '"%Y-%m-%d %H:%M:%S.%f"'),
        '"vehicle_tag":' || to_json(vehicle_tag),
        '"direction":' || to_json(direction),
        '"axle_kg":' || axle_kg
    ) || '}' AS value
    FROM gate_readings
)
