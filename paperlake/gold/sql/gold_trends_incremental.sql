-- Silver is rebuilt in full as it stands before and after every batch.
WITH rebuilt AS (
    SELECT b.batch_id, is_after, year_month, primary_category
    FROM (SELECT DISTINCT batch_id, unnest([false, true]) AS is_after FROM bronze_records) b
    JOIN candidates c ON NOT is_bronze OR c.batch_id < b.batch_id + is_after::INTEGER
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_id, is_after, paper_id
        ORDER BY is_bronze DESC, c.batch_id DESC, version_no DESC, row_no DESC
    ) = 1
)
SELECT batch_id, year_month, primary_category,
    count(*) FILTER (is_after) - count(*) FILTER (NOT is_after) AS count_change,
    count(*) FILTER (is_after) AS paper_count
FROM rebuilt
WHERE primary_category IS NOT NULL
GROUP BY ALL
HAVING count_change <> 0
