WITH counted AS (
    SELECT * FROM feed JOIN ingest_runs USING (run_no) WHERE published_ts IS NOT NULL
),
marks AS (
    SELECT r.run_no, max(published_ts) AS prior_mark
    FROM ingest_runs r JOIN counted c ON c.phrase = r.phrase AND c.run_no < r.run_no
    GROUP BY r.run_no
)
SELECT record_no, run_no, id, published_ts, prior_mark,
    date_diff('second', published_ts, prior_mark) AS behind_seconds,
    EXISTS (SELECT 1 FROM counted e WHERE e.id = c.id AND e.run_no < c.run_no) AS seen_before
FROM counted c JOIN marks USING (run_no)
WHERE published_ts < date_trunc('minute', prior_mark)
