SELECT record_no, published, published_ts IS NOT NULL AS is_valid, published_ts FROM feed
