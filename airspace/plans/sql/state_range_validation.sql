WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
r AS (SELECT snapshot_id, pos, list_filter([
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'no_position' END,
        CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) AND (latitude < -90 OR latitude > 90) THEN 'lat_range' END,
        CASE WHEN longitude IS NOT NULL AND NOT isnan(longitude) AND (longitude < -180 OR longitude > 180) THEN 'lon_range' END,
        CASE WHEN velocity IS NOT NULL AND (isnan(velocity) OR velocity < 0) THEN 'bad_velocity' END,
        CASE WHEN icao24 IS NULL OR NOT regexp_full_match(icao24, '[0-9a-f]{6}') THEN 'bad_icao24' END,
        CASE WHEN baroAltitude IS NOT NULL AND geoAltitude IS NOT NULL AND NOT isnan(baroAltitude) AND NOT isnan(geoAltitude)
                  AND abs(baroAltitude - geoAltitude) > 500 THEN 'alt_disagree' END], lambda x: x IS NOT NULL) AS reasons
      FROM s)
SELECT snapshot_id, pos, len(reasons) = 0 AS is_valid, reasons FROM r
