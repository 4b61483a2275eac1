SELECT phrase, paper_id,
    contains(lower(title), lower(phrase)) IS TRUE AS in_title,
    contains(lower(summary), lower(phrase)) IS TRUE AS in_summary,
    list_bool_or([contains(lower(t), lower(phrase)) FOR t IN authors]) IS TRUE AS in_authors,
    list_bool_or([contains(lower(t), lower(phrase)) FOR t IN categories]) IS TRUE AS in_categories
FROM papers JOIN phrases ON list_bool_or([contains(lower(t), lower(phrase)) FOR t IN texts])
