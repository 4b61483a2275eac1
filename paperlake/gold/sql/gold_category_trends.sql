SELECT year_month, primary_category, count(*) AS paper_count,
    count(DISTINCT paper_id) AS unique_papers
FROM papers
WHERE primary_category IS NOT NULL
GROUP BY ALL
