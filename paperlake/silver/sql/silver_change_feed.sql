WITH states AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY paper_id, is_bronze, batch_id ORDER BY version_no DESC, row_no DESC
    ) = 1
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY is_bronze, batch_id) AS step
    FROM states
)
SELECT n.batch_id, n.paper_id,
    CASE WHEN n.step = 1 THEN 'insert' ELSE 'update' END AS change_type,
    o.id AS old_id, n.id AS new_id,
    CASE WHEN n.step > 1 THEN concat_ws(
        ',',
        CASE WHEN o.id IS DISTINCT FROM n.id THEN 'id' END,
        CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
        CASE WHEN o.summary IS DISTINCT FROM n.summary THEN 'summary' END,
        CASE WHEN o.authors IS DISTINCT FROM n.authors THEN 'authors' END,
        CASE WHEN o.published IS DISTINCT FROM n.published THEN 'published' END,
        CASE WHEN o.primary_category IS DISTINCT FROM n.primary_category
            THEN 'primary_category' END,
        CASE WHEN o.categories IS DISTINCT FROM n.categories THEN 'categories' END
    ) END AS changed_fields,
    coalesce(n.version_no < o.version_no, false) AS is_downgrade
FROM steps n LEFT JOIN steps o ON o.paper_id = n.paper_id AND o.step = n.step - 1
WHERE n.is_bronze AND changed_fields IS DISTINCT FROM ''
