WITH ${week_by_minute},
${readings}
SELECT window_id // 1440 AS batch_no, window_id, readings.*
FROM windows JOIN readings ON read_at BETWEEN low AND high
