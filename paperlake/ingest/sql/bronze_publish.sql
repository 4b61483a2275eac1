SELECT run_no,
    replace(phrase, ' ', '_') || '_' || translate(run_id, ':+', '--') || '.json' AS bronze_name,
    id, title, summary, authors, published, primary_category, categories
FROM checked JOIN ingest_runs USING (run_no)
WHERE rejection_reason IS NULL
