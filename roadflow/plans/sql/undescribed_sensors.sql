-- Reporting sensor keys that no description row lists.
SELECT sensor_id, descriptive_id, count(*) AS rows, min(load_date) AS first_load,
       max(load_date) AS last_load
FROM sensor_readings r
WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sensor_descriptions d
                  WHERE d.sensor_id = r.sensor_id AND d.descriptive_id = r.descriptive_id)
GROUP BY ALL
