-- Each consumer's highest commit.
commits AS (
    SELECT table_name, group_name, max(committed_offset) AS done
    FROM offset_commits
    GROUP BY ALL
)
