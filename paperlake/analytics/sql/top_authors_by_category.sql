SELECT primary_category,
    row_number() OVER (PARTITION BY primary_category ORDER BY count(*) DESC, author)::INTEGER
        AS rank_no,
    author, count(*) AS paper_count, sum(1 / team_size) AS credit
FROM signatures JOIN stored_papers USING (paper_id)
WHERE primary_category IS NOT NULL
GROUP BY primary_category, author
QUALIFY rank_no <= 10
