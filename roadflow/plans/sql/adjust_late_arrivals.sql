-- Stamped files: event time = stamp minute, adjusted = later of it and arrival minus 60 s.
WITH stamped AS (
    SELECT *, feed_a AS feed,
           strptime(stamp, '%Y%m%d%H%M') AT TIME ZONE 'UTC' AS event_time
    FROM (
        SELECT *, regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 1) AS feed_a,
                  regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 3) AS feed_b,
                  regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 4) AS stamp
        FROM archive_files
    )
    WHERE feed_a <> '' AND feed_a = feed_b AND try_strptime(stamp, '%Y%m%d%H%M') IS NOT NULL
)
SELECT path, feed, arrived_at, event_time,
       greatest(event_time, arrived_at - INTERVAL 60 SECOND) AS adjusted_time
FROM stamped
