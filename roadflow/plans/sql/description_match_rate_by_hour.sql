-- Per load hour: sensor-minutes reported and those with a description 0 to 120 s later.
WITH minutes AS (
    SELECT sensor_id, descriptive_id, hour_key, load_date, max(generated_date) AS generated_date
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND hour_key IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT m.hour_key, count(*) AS matched_minutes FROM minutes m
    WHERE EXISTS (SELECT 1 FROM sensor_descriptions d
                  WHERE d.sensor_id = m.sensor_id AND d.descriptive_id = m.descriptive_id
                    AND d.load_date - m.generated_date BETWEEN INTERVAL 0 SECOND AND INTERVAL 120 SECOND)
    GROUP BY m.hour_key
)
SELECT hour_key, count(*) AS sensor_minutes, coalesce(any_value(x.matched_minutes), 0) AS matched_minutes,
       coalesce(any_value(x.matched_minutes), 0) / count(*) AS match_rate
FROM minutes LEFT JOIN matched x USING (hour_key)
GROUP BY hour_key
