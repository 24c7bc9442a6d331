WITH ${commits}
SELECT table_name, group_name, row_offset, payload
FROM held_rows LEFT JOIN commits USING (table_name, group_name)
WHERE row_offset > coalesce(done, -1)
