SELECT phrase,
    row_number() OVER (PARTITION BY phrase ORDER BY published_ts, record_no)::INTEGER AS ordinal,
    record_no, id, published_ts
FROM feed_mentions
WHERE date_trunc('minute', published_ts) BETWEEN date_trunc('minute', mark) AND last_run
QUALIFY ordinal <= 100
