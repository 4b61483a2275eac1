WITH signed AS (
    SELECT *, place = min(place) OVER (PARTITION BY paper_id) AS leads,
        count(*) OVER (PARTITION BY author, primary_category) AS in_category
    FROM signatures JOIN papers USING (paper_id)
)
SELECT author, count(*) AS paper_count, count(*) FILTER (leads) AS first_author_count,
    count(*) FILTER (team_size = 1) AS solo_count,
    min(published_ts) AS first_published, max(published_ts) AS last_published,
    first(primary_category ORDER BY in_category DESC, primary_category) FILTER (has_category)
        AS main_category
FROM signed
GROUP BY author
