WITH windows AS (
    SELECT run_no, run_id, phrase, mark AS window_start,
        make_timestamp(epoch_us(logical_date)) AS window_end
    FROM ingest_runs JOIN phrases USING (phrase)
)
SELECT w.run_no, window_start, window_end,
    'all:"' || w.phrase || '" AND submittedDate:[' || strftime(window_start, '%Y%m%d%H%M')
        || ' TO ' || strftime(window_end, '%Y%m%d%H%M') || ']' AS search_text,
    translate(run_id, ':+', '--') AS batch_name,
    count(record_no) AS pending_records,
    (count(record_no) + 99) // 100 AS pages_needed
FROM windows w LEFT JOIN feed_mentions m
    ON m.phrase = w.phrase AND date_trunc('minute', published_ts)
        BETWEEN date_trunc('minute', window_start) AND date_trunc('minute', window_end)
GROUP BY ALL
