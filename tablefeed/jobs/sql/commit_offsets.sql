WITH stepped AS (
    SELECT *, greatest(-1, max(committed_offset) OVER (
        PARTITION BY table_name, group_name ORDER BY commit_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS previous_offset
    FROM (SELECT DISTINCT table_name, group_name, commit_seq, committed_offset FROM offset_commits)
)
SELECT *,
    CASE sign(committed_offset - previous_offset)
        WHEN 1 THEN 'advanced' WHEN 0 THEN 'repeated' ELSE 'out_of_order'
    END AS outcome,
    greatest(committed_offset - previous_offset, 0) AS released_offsets
FROM stepped
