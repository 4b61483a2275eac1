SELECT primary_category, year(published_ts)::INTEGER AS published_year, count(*) AS paper_count,
    avg(team_size) AS mean_size, median(team_size) AS median_size,
    max(team_size)::INTEGER AS max_size, count(*) FILTER (team_size = 1) / count(*) AS solo_share
FROM papers JOIN (SELECT DISTINCT paper_id, team_size FROM signatures) USING (paper_id)
WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
GROUP BY ALL
