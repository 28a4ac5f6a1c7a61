-- Sums and counts of vehicle counts per sensor, load hour and UTC weekday-hour slot.
SELECT sensor_id, descriptive_id, hour_key,
       CAST(dayofweek(generated_date AT TIME ZONE 'UTC') + 1 AS INTEGER) AS week_day,
       CAST(hour(generated_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(sum(vehicles_number) AS BIGINT) AS vehicles, count(vehicles_number) AS counted
FROM sensor_readings
WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
GROUP BY ALL
