-- Ten sensors with the most counted vehicles per UTC day; ties by sensor_id, descriptive_id.
WITH daily AS (
    SELECT CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS day, sensor_id, descriptive_id,
           CAST(coalesce(sum(vehicles_number), 0) AS BIGINT) AS vehicles
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day
                   ORDER BY vehicles DESC, sensor_id, descriptive_id) AS INTEGER) AS rank
    FROM daily
)
SELECT day, rank, sensor_id, descriptive_id, vehicles FROM ranked WHERE rank <= 10
