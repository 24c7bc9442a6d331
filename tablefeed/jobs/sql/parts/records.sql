-- The last put of each consumer and window, with the bounds that are sent to the database.
records AS (
    SELECT *,
        date_trunc('second', make_timestamp(window_start_ms * 1000)) AS low,
        date_trunc('second', make_timestamp(window_end_ms * 1000)) AS high
    FROM ledger_puts
    QUALIFY row_number() OVER (PARTITION BY table_name, group_name, window_start_ms ORDER BY put_id DESC) = 1
)
