WITH capped AS (
    SELECT checked.* FROM checked JOIN ingest_runs USING (run_no)
    QUALIFY coalesce(max_results, 0) <= 0
        OR row_number() OVER (PARTITION BY run_no ORDER BY record_no) <= max_results
),
totals AS (
    SELECT run_no, count(record_no) AS total_input, count(rejection_reason) AS quarantined_rows,
        max(published_ts) FILTER (rejection_reason IS NULL) AS latest,
        CASE
            WHEN quarantined_rows / nullif(total_input, 0) > coalesce(min(max_rejection_rate), 0.2)
            THEN 'failed'
            WHEN quarantined_rows = total_input THEN 'no_data'
            ELSE 'published'
        END AS status
    FROM ingest_runs LEFT JOIN capped USING (run_no)
    GROUP BY run_no
)
SELECT run_no, status, total_input, quarantined_rows,
    CASE WHEN status = 'published' THEN total_input - quarantined_rows ELSE 0 END AS bronze_rows,
    CASE WHEN status = 'published' THEN latest END AS mark_written
FROM totals
