-- Versions of each sensor's description; an attribute that a copy leaves out stays as it was.
WITH copies AS (
    SELECT * FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND load_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, descriptive_id, load_date
        ORDER BY process_date DESC NULLS LAST, rough_textual_description DESC NULLS LAST, road_id DESC NULLS LAST,
                 local_processing_unit DESC NULLS LAST, lane DESC NULLS LAST, reference_point DESC NULLS LAST,
                 coord_x_belge_1972 DESC NULLS LAST, coord_y_belge_1972 DESC NULLS LAST,
                 longitude DESC NULLS LAST, latitude DESC NULLS LAST) = 1
), filled AS (
    SELECT sensor_id, descriptive_id, load_date,
           last_value(rough_textual_description IGNORE NULLS) OVER w AS rough_textual_description,
           last_value(road_id IGNORE NULLS) OVER w AS road_id,
           last_value(local_processing_unit IGNORE NULLS) OVER w AS local_processing_unit,
           last_value(lane IGNORE NULLS) OVER w AS lane,
           last_value(reference_point IGNORE NULLS) OVER w AS reference_point,
           last_value(coord_x_belge_1972 IGNORE NULLS) OVER w AS coord_x_belge_1972,
           last_value(coord_y_belge_1972 IGNORE NULLS) OVER w AS coord_y_belge_1972,
           last_value(longitude IGNORE NULLS) OVER w AS longitude,
           last_value(latitude IGNORE NULLS) OVER w AS latitude
    FROM copies
    WINDOW w AS (PARTITION BY sensor_id, descriptive_id ORDER BY load_date ROWS UNBOUNDED PRECEDING)
), places AS (
    SELECT *, row(rough_textual_description, road_id, local_processing_unit, lane, reference_point,
                  coord_x_belge_1972, coord_y_belge_1972, longitude, latitude) AS place
    FROM filled
), versions AS (
    SELECT * FROM places
    WINDOW w AS (PARTITION BY sensor_id, descriptive_id ORDER BY load_date)
    QUALIFY row_number() OVER w = 1 OR place IS DISTINCT FROM lag(place) OVER w
)
SELECT sensor_id, descriptive_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY sensor_id, descriptive_id ORDER BY load_date) AS valid_to,
       rough_textual_description, road_id, local_processing_unit, lane, reference_point,
       coord_x_belge_1972, coord_y_belge_1972, longitude, latitude
FROM versions
