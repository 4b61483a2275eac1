SELECT record_no, f.id, fetched_at, min(b.landed_at) AS landed_at,
    (epoch_us(min(b.landed_at)) - epoch_us(fetched_at)) // 1000000 AS delay_seconds,
    min(b.landed_at) IS NULL AS missed
FROM feed f LEFT JOIN bronze b
    ON b.id = f.id AND b.landed_at BETWEEN fetched_at AND fetched_at + INTERVAL 24 HOURS
WHERE f.has_id
GROUP BY record_no, f.id, fetched_at
