SELECT record_no, run_no,
    replace(phrase, ' ', '_') || '_' || translate(run_id, ':+', '--') || '_rejected.json'
        AS quarantine_name,
    rejection_reason, id, title, summary, authors, published, primary_category, categories
FROM checked JOIN ingest_runs USING (run_no)
WHERE rejection_reason IS NOT NULL
