SELECT published_year, subject, primary_category,
    count(DISTINCT paper_id) AS paper_count, count(DISTINCT author) AS author_count
FROM (
    SELECT *, year(published_ts)::INTEGER AS published_year,
        split_part(primary_category, '.', 1) AS subject
    FROM papers LEFT JOIN signatures USING (paper_id)
    WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
)
GROUP BY ROLLUP (published_year), ROLLUP (subject, primary_category)
HAVING count(*) > 0
