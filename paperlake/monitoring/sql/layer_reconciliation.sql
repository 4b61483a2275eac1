WITH delivered AS (
    SELECT paper_id, count(*) AS feed_rows, max(version_no) AS feed_version
    FROM keyed_feed GROUP BY paper_id
),
held AS (
    SELECT paper_id, count(DISTINCT row_no) AS bronze_rows, bool_or(NOT is_bronze) AS is_stored,
        max(version_no) AS lake_version
    FROM candidates GROUP BY paper_id
)
SELECT paper_id, coalesce(feed_rows, 0) AS feed_rows, coalesce(bronze_rows, 0) AS bronze_rows,
    coalesce(is_stored, false) AS is_stored, feed_version, lake_version,
    CASE
        WHEN lake_version IS NULL THEN 'not_landed'
        WHEN feed_version IS NULL THEN 'lake_only'
        WHEN feed_version > lake_version THEN 'stale'
        ELSE 'current'
    END AS status
FROM delivered FULL JOIN held USING (paper_id)
