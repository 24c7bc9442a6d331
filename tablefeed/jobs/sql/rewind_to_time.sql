WITH ${records},
${commits},
cuts AS (
    SELECT table_name, group_name, window_start_ms AS resume_ms, start_offset AS resume_offset
    FROM records
    WHERE window_end_ms >= epoch_ms(TIMESTAMP '2019-04-22')
    QUALIFY row_number() OVER (PARTITION BY table_name, group_name ORDER BY window_start_ms) = 1
)
SELECT table_name, group_name, resume_ms, resume_offset, count(*) AS dropped_windows,
    sum(greatest(end_offset - start_offset, 0))::BIGINT AS dropped_offsets,
    least(resume_offset, coalesce(done, -1)) AS new_commit
FROM cuts JOIN records USING (table_name, group_name) LEFT JOIN commits USING (table_name, group_name)
WHERE window_start_ms >= resume_ms
GROUP BY ALL
