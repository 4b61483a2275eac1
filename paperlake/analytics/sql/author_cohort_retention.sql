WITH active AS (
    SELECT author, date_trunc('quarter', published_ts)::DATE AS quarter,
        min(quarter) OVER (PARTITION BY author) AS cohort_start
    FROM signatures JOIN papers USING (paper_id)
    WHERE published_ts IS NOT NULL
),
cohorts AS (SELECT cohort_start, count(DISTINCT author) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_start, (date_diff('month', cohort_start, quarter) // 3)::INTEGER AS quarters_since,
    count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, quarter, cohort_size
