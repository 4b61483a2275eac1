WITH reports AS (
    SELECT phrase, count(record_no) AS total_input, count(rejection_reason) AS rejected_count
    FROM ingest_runs LEFT JOIN checked USING (run_no)
    GROUP BY run_no, phrase
),
trials AS (
    SELECT *, total_input - rejected_count AS clean_count,
        unnest([0.02, 0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS trial_limit
    FROM reports
),
verdicts AS (
    SELECT *, total_input > 0 AND rejected_count / total_input > trial_limit AS fails FROM trials
)
SELECT phrase, trial_limit, count(*) AS run_count, count(*) FILTER (fails) AS failed_runs,
    coalesce(sum(clean_count) FILTER (fails), 0)::BIGINT AS withheld_records,
    withheld_records / nullif(sum(clean_count), 0) AS withheld_share
FROM verdicts
GROUP BY phrase, trial_limit
