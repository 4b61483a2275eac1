SELECT run_no,
    count(record_no) AS total_input,
    count(record_no) - count(rejection_reason) AS clean_count,
    count(rejection_reason) AS rejected_count,
    count(*) FILTER (missing <> '') AS missing_fields,
    count(*) FILTER (rejection_reason = 'invalid_published_date') AS invalid_date,
    count(*) FILTER (rejection_reason = 'duplicate_in_batch') AS duplicate_in_batch,
    rejected_count / nullif(total_input, 0) AS rejection_rate,
    coalesce(rejection_rate <= coalesce(min(max_rejection_rate), 0.2), true) AS passed
FROM ingest_runs LEFT JOIN checked USING (run_no)
GROUP BY run_no
