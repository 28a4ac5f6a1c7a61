-- Per sensor and UTC day: reported minutes and minutes with each fault flag.
WITH minutes AS (
    SELECT sensor_id, descriptive_id, load_date,
           max(CASE WHEN failure_status = '1' THEN 1 ELSE 0 END) AS f,
           max(CASE WHEN availability = '0' THEN 1 ELSE 0 END) AS u,
           max(CASE WHEN data_regularity = '0' THEN 1 ELSE 0 END) AS i,
           max(CASE WHEN recent_data = '0' THEN 1 ELSE 0 END) AS s
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, descriptive_id, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS minutes, CAST(sum(f) AS BIGINT) AS failure_minutes,
       CAST(sum(u) AS BIGINT) AS unavailable_minutes, CAST(sum(i) AS BIGINT) AS invalid_minutes,
       CAST(sum(s) AS BIGINT) AS stale_minutes
FROM minutes GROUP BY ALL
