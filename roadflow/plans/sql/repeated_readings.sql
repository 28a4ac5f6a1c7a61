-- Staging keys with two or more rows and their number of distinct versions (lineage ignored).
WITH versions AS (
    SELECT load_date, sensor_id, descriptive_id, vehicle_class, count(*) AS copies
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
      AND vehicle_class IS NOT NULL
    GROUP BY load_date, hour_key, generated_date, last_modified, sensor_id, descriptive_id,
             local_processing_unit, observation_time, measurement_date, recent_data, availability,
             failure_status, data_regularity, vehicle_class, vehicles_number,
             arithmetic_average_speed, harmonic_average_speed, occupancy, availability_degree,
             average_speed
)
SELECT load_date, sensor_id, descriptive_id, vehicle_class, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS versions
FROM versions GROUP BY ALL HAVING sum(copies) >= 2
