-- The valid ticks that are not dated well after their arrival.
-- uses: valid_ticks
SELECT * FROM valid_ticks WHERE traded_at <= received_at + INTERVAL 5 MINUTES
