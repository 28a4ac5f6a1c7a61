-- Newest description row per sensor key: greatest load_date, then greatest (latitude, longitude).
SELECT sensor_id, descriptive_id, load_date AS date, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, descriptive_id
               ORDER BY load_date DESC NULLS LAST, latitude DESC NULLS LAST,
                        longitude DESC NULLS LAST) AS rn
    FROM sensor_descriptions WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
) WHERE rn = 1 AND load_date IS NOT NULL
