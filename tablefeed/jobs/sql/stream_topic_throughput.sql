SELECT topic, time_bucket(INTERVAL 10 MINUTES, appended_at) AS period_start, count(*) AS messages,
    count(*) FILTER (payload IS NULL) AS null_messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    coalesce(max(strlen(payload)), 0) AS max_payload_bytes
FROM topic_records
GROUP BY ALL
