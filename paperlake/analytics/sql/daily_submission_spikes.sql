SELECT published_day, paper_count,
    CASE WHEN published_day - min(published_day) OVER () >= 28 THEN coalesce(sum(paper_count) OVER (
        ORDER BY published_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0) / 28 END AS baseline,
    coalesce(paper_count > 2 * baseline, false) AS is_spike
FROM (
    SELECT published_ts::DATE AS published_day, count(*) AS paper_count
    FROM papers WHERE published_ts IS NOT NULL GROUP BY ALL
)
