-- The topic records with those members of a strictly well-formed payload that have their column's type.
bodies AS (
    SELECT *, ${json_body} AS body
    FROM topic_records
),
messages AS (
    SELECT *,
        list_transform([body -> 'scan_id'], ${json_integer})[1] AS scan_id,
        if(json_type(body, 'table_name') = 'VARCHAR', body ->> 'table_name', NULL) AS table_name,
        list_transform([body -> 'scanned_at'], ${json_time})[1] AS scanned_at,
        list_transform([body -> 'inserted_at'], ${json_time})[1] AS inserted_at,
        list_transform([body -> 'parcel_id'], ${json_integer})[1] AS parcel_id,
        if(json_type(body, 'status') = 'VARCHAR', body ->> 'status', NULL) AS status,
        if(
            json_type(body, 'weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(body ->> 'weight_kg' AS DECIMAL(9, 3)), NULL
        ) AS weight_kg,
        if(json_type(body, 'note') = 'VARCHAR', body ->> 'note', NULL) AS note
    FROM bodies
)
