-- Locations plus the sentinel for a missing location.
SELECT location_id, location_name, location_type, region FROM (SELECT DISTINCT * FROM locations) l
UNION ALL
SELECT '__NO_LOC__', 'Sentinel — source NULL', 'UNKNOWN', 'UNKNOWN'
