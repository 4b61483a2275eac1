SELECT phrase,
    row_number() OVER (PARTITION BY phrase ORDER BY id_count DESC, minute_start)::INTEGER
        AS rank_no,
    minute_start, id_count, id_count >= 100 AS stalls
FROM (
    SELECT phrase, date_trunc('minute', published_ts) AS minute_start,
        count(DISTINCT id) AS id_count
    FROM feed_mentions
    WHERE has_id AND published_ts IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
