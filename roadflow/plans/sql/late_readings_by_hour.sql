-- Per load hour: rows, rows published more than 60 s before loading, largest lag in seconds.
SELECT hour_key, count(*) AS rows,
       count(*) FILTER (WHERE load_date - generated_date > INTERVAL 60 SECOND) AS late_rows,
       CAST(max(floor(epoch_us(load_date) / 1e6 - epoch_us(generated_date) / 1e6)) AS BIGINT)
           AS max_lag_seconds
FROM sensor_readings WHERE hour_key IS NOT NULL
GROUP BY hour_key
