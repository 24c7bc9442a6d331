SELECT *
FROM gate_readings
WHERE read_at BETWEEN TIMESTAMP '2019-04-19 08:00:00' AND TIMESTAMP '2019-04-23 17:00:00'
