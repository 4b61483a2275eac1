SELECT paper_id, version_no, id, title, summary, authors, published, primary_category, categories,
    batch_id, CASE WHEN is_bronze THEN 'bronze' ELSE 'stored' END AS origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY paper_id ORDER BY version_no DESC, is_bronze DESC, batch_id DESC, row_no DESC
) = 1
