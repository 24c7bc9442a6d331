WITH requests AS (
    SELECT DISTINCT table_name, group_name, batch_no, coalesce(start_offset, -1) AS after, end_offset AS upto
    FROM batch_ranges
    UNION ALL
    SELECT table_name, group_name, coalesce(max(batch_no) + 1, 0), coalesce(arg_max(end_offset, batch_no), -1), NULL
    FROM (SELECT DISTINCT table_name, group_name FROM held_rows) LEFT JOIN batch_ranges USING (table_name, group_name)
    GROUP BY table_name, group_name
)
SELECT table_name, group_name, batch_no, row_offset, payload
FROM requests JOIN held_rows USING (table_name, group_name)
WHERE row_offset > after AND (upto IS NULL OR row_offset <= upto)
