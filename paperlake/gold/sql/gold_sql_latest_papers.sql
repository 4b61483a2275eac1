SELECT primary_category,
    row_number() OVER (
        PARTITION BY primary_category ORDER BY published_ts DESC, paper_id
    )::INTEGER AS rank_no,
    paper_id, title, authors_str, published_ts
FROM papers
WHERE primary_category IS NOT NULL AND published_ts IS NOT NULL
QUALIFY rank_no <= 10
