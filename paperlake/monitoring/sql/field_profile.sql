WITH cells AS (
    SELECT run_no, field_name, to_json(content) AS content, length(content) AS size,
        NOT coalesce(regexp_matches(content, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS is_blank
    FROM feed_records UNPIVOT INCLUDE NULLS (
        content FOR field_name IN (id, title, summary, published, primary_category)
    )
    UNION ALL
    SELECT run_no, field_name, to_json(content), len(content), coalesce(len(content), 0) = 0
    FROM feed_records UNPIVOT INCLUDE NULLS (content FOR field_name IN (authors, categories))
)
SELECT run_no, field_name, count(*) AS row_count, count(*) - count(size) AS null_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(DISTINCT content) FILTER (size IS NOT NULL) AS distinct_count,
    max(size)::INTEGER AS max_length
FROM cells
GROUP BY ALL
