WITH findings AS (
    SELECT batch_id, paper_id, unnest([
        {expectation: 'key_matches_id', is_broken: named_paper IS DISTINCT FROM paper_id},
        {expectation: 'required_fields_filled', is_broken: missing <> ''},
        {expectation: 'date_valid', is_broken: fault = 'invalid_published_date'},
        {expectation: 'published_before_loaded', is_broken: published_ts > ingested_at},
        {expectation: 'main_category_filled', is_broken: NOT has_category},
        {
            expectation: 'main_category_listed',
            is_broken: has_category AND list_contains(categories, primary_category) IS NOT TRUE
        }
    ], recursive := true)
    FROM papers
)
SELECT batch_id, count(*) AS batch_rows, expectation, count(*) FILTER (is_broken) AS failed_rows,
    min(paper_id) FILTER (is_broken) AS example_paper_id
FROM findings
GROUP BY batch_id, expectation
