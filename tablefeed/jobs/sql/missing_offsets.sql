WITH ${commits},
${newest},
requested AS (
    SELECT table_name, group_name, unnest(generate_series(coalesce(done, -1) + 1, end_offset)) AS row_offset
    FROM newest LEFT JOIN commits USING (table_name, group_name)
),
missing AS (
    SELECT *, row_offset - row_number() OVER (PARTITION BY table_name, group_name ORDER BY row_offset) AS run
    FROM requested ANTI JOIN held_rows USING (table_name, group_name, row_offset)
)
SELECT table_name, group_name, min(row_offset) AS first_offset, max(row_offset) AS last_offset, count(*) AS offset_count
FROM missing
GROUP BY table_name, group_name, run
