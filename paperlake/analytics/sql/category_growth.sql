WITH counts AS (
    SELECT primary_category, date_trunc('month', published_ts) AS month, count(*) AS paper_count
    FROM papers
    WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT primary_category, unnest(generate_series(
        min(month), (SELECT max(month) FROM counts), INTERVAL 1 MONTH
    )) AS month
    FROM counts GROUP BY primary_category
),
series AS (
    SELECT primary_category, month, coalesce(paper_count, 0) AS paper_count
    FROM grid LEFT JOIN counts USING (primary_category, month)
)
SELECT primary_category, left(month::VARCHAR, 7) AS year_month, paper_count,
    paper_count / nullif(sum(paper_count) OVER (PARTITION BY month), 0) AS month_share,
    paper_count / nullif(lag(paper_count) OVER by_month, 0) - 1 AS monthly_growth,
    paper_count / nullif(lag(paper_count, 12) OVER by_month, 0) - 1 AS yearly_growth,
    (sum(paper_count) OVER by_month)::BIGINT AS running_total
FROM series
WINDOW by_month AS (PARTITION BY primary_category ORDER BY month)
