SELECT 1 AS refresh_no, 'category_trends' AS table_name,
    count(DISTINCT (year_month, primary_category)) AS rows_written
FROM papers WHERE primary_category IS NOT NULL
UNION ALL
SELECT 1, 'papers_enriched', count(*) FROM papers
UNION ALL
SELECT 2, 'category_trends', count(DISTINCT (year_month, primary_category))
FROM merged WHERE primary_category IS NOT NULL
UNION ALL
SELECT 2, 'papers_enriched', count(*) FROM merged
