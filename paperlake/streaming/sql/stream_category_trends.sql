SELECT year_month, primary_category, count(*) AS paper_count
FROM (
    SELECT * FROM keyed_bronze
    QUALIFY row_number() OVER (
        PARTITION BY paper_id ORDER BY batch_id DESC, version_no DESC, row_no DESC
    ) = 1
)
WHERE primary_category IS NOT NULL
GROUP BY ALL
