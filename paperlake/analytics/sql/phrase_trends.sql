SELECT phrase, year_month, count(*) AS paper_count,
    count(*) FILTER (list_bool_or([contains(lower(t), lower(phrase)) FOR t IN texts]))
        AS mention_count,
    mention_count / paper_count AS mention_share
FROM papers JOIN phrases ON published_ts IS NOT NULL
GROUP BY phrase, year_month
