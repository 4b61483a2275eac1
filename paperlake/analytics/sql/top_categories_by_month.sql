WITH counts AS (
    SELECT primary_category, date_trunc('month', published_ts) AS month, count(*) AS paper_count
    FROM papers
    WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY paper_count DESC)::INTEGER AS rank_no
    FROM counts
)
SELECT left(r.month::VARCHAR, 7) AS year_month, r.primary_category, r.paper_count, r.rank_no,
    p.rank_no AS previous_rank
FROM ranked r LEFT JOIN ranked p
    ON p.primary_category = r.primary_category AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.rank_no <= 5
