WITH ${messages},
steps AS (
    SELECT topic, topic_partition, table_name,
        epoch_us(max(scanned_at) OVER (PARTITION BY topic, topic_partition, table_name ORDER BY topic_offset))
            - epoch_us(scanned_at) AS step_back_us
    FROM messages
    WHERE table_name IS NOT NULL AND scanned_at IS NOT NULL
)
SELECT topic, topic_partition, table_name, count(*) AS records, count(*) FILTER (step_back_us > 0) AS out_of_order,
    max(step_back_us) AS max_step_back_us
FROM steps
GROUP BY ALL
