-- uses: segment_history
SELECT fetched_at, count(segment) AS segments_count,
       coalesce(sum(crypto_count), 0)::BIGINT AS total_records,
       concat('[', string_agg(
         printf('{"name":"%s","count":%d,"sentiment":"%s"}',
                segment, crypto_count, segment_sentiment),
         ',' ORDER BY segment
       ), ']') AS segments_json
FROM (SELECT DISTINCT fetched_at FROM market_snapshots)
LEFT JOIN segment_history USING (fetched_at)
GROUP BY fetched_at
