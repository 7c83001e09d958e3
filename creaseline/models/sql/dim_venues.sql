SELECT venue_hash AS venue_id, venue AS venue_name, city
FROM {hashed_deliveries}
WHERE venue || city IS NOT NULL
GROUP BY ALL
