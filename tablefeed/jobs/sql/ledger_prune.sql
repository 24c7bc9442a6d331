WITH ${records},
${commits}
SELECT table_name, group_name, window_start_ms, put_id, start_offset, end_offset,
    CASE
        WHEN row_number() OVER (PARTITION BY table_name, group_name ORDER BY end_offset DESC, put_id DESC) = 1
            THEN 'position'
        WHEN end_offset > start_offset AND end_offset > coalesce(done, -1) THEN 'pending'
        WHEN written_at >= TIMESTAMP '2019-04-24' THEN 'recent'
    END AS reason
FROM records LEFT JOIN commits USING (table_name, group_name)
QUALIFY reason IS NOT NULL
