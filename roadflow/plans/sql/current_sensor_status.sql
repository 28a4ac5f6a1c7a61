-- Latest health flags per described sensor (greatest generated_date, then process_date;
-- remaining ties go to the greatest flag values).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, descriptive_id
                   ORDER BY generated_date DESC NULLS LAST, process_date DESC NULLS LAST,
                            measurement_date DESC NULLS LAST, recent_data DESC NULLS LAST,
                            availability DESC NULLS LAST, failure_status DESC NULLS LAST,
                            data_regularity DESC NULLS LAST) AS rn
        FROM sensor_readings WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    ) WHERE rn = 1
), newest AS (
    SELECT sensor_id, descriptive_id, load_date AS date, latitude, longitude, lane
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sensor_id, descriptive_id
            ORDER BY load_date DESC NULLS LAST, latitude DESC NULLS LAST,
                     longitude DESC NULLS LAST, lane DESC NULLS LAST) AS rn
        FROM sensor_descriptions
        WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT n.lane AS lane_ref, n.longitude, n.latitude, l.descriptive_id, l.sensor_id,
       l.measurement_date AS update_time, l.recent_data AS update_rate, l.availability,
       l.failure_status, l.data_regularity, l.generated_date AS last_update
FROM latest l JOIN newest n USING (sensor_id, descriptive_id)
