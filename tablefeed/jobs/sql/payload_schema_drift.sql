WITH ${messages},
objects AS (
    SELECT topic, appended_at::DATE AS append_date, body, count(*) OVER (PARTITION BY topic, append_date) AS total
    FROM bodies
    WHERE body IS NOT NULL
)
SELECT topic, append_date, m.key AS member,
    CASE m.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(m.type)
    END AS kind,
    count(*) AS records, count(*) / any_value(total) AS share
FROM objects, json_each(body) m
GROUP BY ALL
