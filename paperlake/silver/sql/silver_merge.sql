SELECT paper_id, id, title, summary, authors, published, primary_category, categories, batch_id,
    CASE
        WHEN NOT is_bronze THEN 'kept'
        WHEN paper_id IN (SELECT paper_id FROM stored_papers) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM merged
