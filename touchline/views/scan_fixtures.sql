SELECT * EXCLUDE (sequence, is_current) FROM matches WHERE is_current
