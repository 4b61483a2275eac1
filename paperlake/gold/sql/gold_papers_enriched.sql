SELECT paper_id, title, summary, authors_str, primary_category, categories_str, published_ts,
    year_month, ingested_at
FROM papers
