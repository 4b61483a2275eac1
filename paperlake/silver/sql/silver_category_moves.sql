WITH states AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY paper_id, is_bronze, batch_id ORDER BY version_no DESC, row_no DESC
    ) = 1
),
steps AS (
    SELECT paper_id, primary_category AS new_category, version_no,
        lag(primary_category) OVER in_order AS old_category,
        lag(version_no) OVER in_order AS old_version_no
    FROM states
    WINDOW in_order AS (PARTITION BY paper_id ORDER BY is_bronze, batch_id)
)
SELECT old_category, new_category, count(*) AS move_count, count(DISTINCT paper_id) AS paper_count,
    count(*) FILTER (version_no < old_version_no) AS downgrade_count
FROM steps
WHERE old_version_no IS NOT NULL AND old_category IS DISTINCT FROM new_category
GROUP BY old_category, new_category
