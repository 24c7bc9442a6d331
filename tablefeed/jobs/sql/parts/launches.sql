-- The job starts with their durations in seconds: the default if absent, null if unreadable.
launches AS (
    SELECT * EXCLUDE (seconds), seconds[1] AS size_s, seconds[2] AS jump_s, seconds[3] AS delay_s
    FROM (
        SELECT * REPLACE (coalesce(group_name, 'GroupName') AS group_name), list_transform(
            [coalesce(window_size, '1 minute'), coalesce(window_jump, '1 minute'), coalesce(window_delay, '5 minutes')],
            lambda typed: CASE
                WHEN regexp_full_match(typed, '[ -~]*')
                    AND regexp_full_match(lower(typed), ' *[0-9]{1,15} (second|minute|hour)s? *')
                THEN try_cast(regexp_extract(typed, '[0-9]+') AS BIGINT)
                    * CASE WHEN typed ILIKE '%hour%' THEN 3600 WHEN typed ILIKE '%minute%' THEN 60 ELSE 1 END
            END
        ) AS seconds
        FROM feed_launches
    )
)
