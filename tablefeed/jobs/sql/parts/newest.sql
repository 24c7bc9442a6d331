-- Each consumer's position.
newest AS (
    SELECT *
    FROM ledger_puts
    QUALIFY row_number() OVER (PARTITION BY table_name, group_name ORDER BY end_offset DESC, put_id DESC) = 1
)
