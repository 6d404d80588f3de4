-- uses: valid_ticks
SELECT asset_id, venue,
       lag(traded_at) OVER (PARTITION BY asset_id, venue ORDER BY traded_at) AS gap_start,
       traded_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM valid_ticks
QUALIFY gap_seconds > 3600
