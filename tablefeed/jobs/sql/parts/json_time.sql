lambda j: if(
    regexp_full_match(j::VARCHAR, '"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"')
        AND NOT starts_with(j::VARCHAR, '"0000'),
    try_cast(j ->> '$' AS TIMESTAMP), NULL
)
