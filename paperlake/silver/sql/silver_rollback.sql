SELECT paper_id, id, title, summary, authors, published, primary_category, categories, batch_id
FROM candidates
WHERE NOT is_bronze OR batch_id < (SELECT max(batch_id) FROM bronze_records)
QUALIFY row_number() OVER (
    PARTITION BY paper_id ORDER BY is_bronze DESC, batch_id DESC, version_no DESC, row_no DESC
) = 1
