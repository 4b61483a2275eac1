WITH flagged AS (
    SELECT *, version_no IS DISTINCT FROM lag(version_no) OVER (
        PARTITION BY paper_id ORDER BY landed_at, row_no
    ) AS opens
    FROM (
        SELECT DISTINCT paper_id, landed_at, row_no, version_no, title, primary_category
        FROM keyed_bronze
    )
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY paper_id ORDER BY landed_at, row_no
    )::INTEGER AS period_no
    FROM flagged
),
periods AS (
    SELECT *, count(*) OVER (PARTITION BY paper_id, period_no) AS deliveries FROM numbered
)
SELECT paper_id, period_no, version_no, title, primary_category, landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY paper_id ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current, deliveries
FROM periods
WHERE opens
