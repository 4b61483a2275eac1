SELECT phrase, paper_id, row_no, title, landed_at
FROM keyed_bronze JOIN phrases ON list_bool_or([contains(lower(t), lower(phrase)) FOR t IN texts])
WHERE paper_id NOT IN (SELECT paper_id FROM stored_papers)
QUALIFY row_number() OVER (PARTITION BY phrase, paper_id ORDER BY batch_id, row_no) = 1
