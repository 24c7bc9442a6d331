WITH reads AS (
    SELECT table_name, group_name, count(DISTINCT window_start_ms) AS n, max(end_offset) AS top, max(written_at) AS seen
    FROM ledger_puts
    GROUP BY ALL
),
commits AS (
    SELECT table_name, group_name, max(committed_offset) AS top, max(committed_at) AS seen
    FROM offset_commits
    GROUP BY ALL
)
SELECT table_name, group_name, coalesce(n, 0) AS windows_read, coalesce(reads.top, -1) AS read_offset,
    coalesce(commits.top, -1) AS committed_offset, greatest(read_offset - committed_offset, 0) AS uncommitted,
    greatest(reads.seen, commits.seen) AS last_activity
FROM reads FULL JOIN commits USING (table_name, group_name)
