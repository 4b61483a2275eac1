SELECT batch_id, paper_id, row_no, version_no, id, title, published,
    count(DISTINCT row_no) OVER (PARTITION BY batch_id, paper_id) AS candidate_rows
FROM keyed_bronze
QUALIFY row_number() OVER (
    PARTITION BY batch_id, paper_id ORDER BY version_no DESC, row_no DESC
) = 1
