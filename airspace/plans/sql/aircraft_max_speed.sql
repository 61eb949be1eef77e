SELECT icao24, velocity AS max_velocity, snapshot_ts AS at_ts, snapshot_id, pos, callsign FROM state_vectors
WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND velocity > 0
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY velocity DESC, snapshot_ts, snapshot_id, pos) = 1
