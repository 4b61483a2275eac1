-- Relations that the statements of all queries may use.
WITH feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), RECORD_TERMS
    FROM feed_records
),
bronze AS (
    SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at), RECORD_TERMS
    FROM bronze_records
),
papers AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at), RECORD_TERMS
    FROM stored_papers
),
keyed_feed AS (SELECT named_paper AS paper_id, * FROM feed WHERE named_paper <> ''),
keyed_bronze AS (SELECT named_paper AS paper_id, * FROM bronze WHERE named_paper <> ''),
-- Stored rows and bronze rows together, as the candidates of a merge.
candidates AS (
    SELECT *, false AS is_bronze FROM papers
    UNION ALL BY NAME
    SELECT *, true AS is_bronze FROM keyed_bronze
),
-- Silver after all of bronze is merged in.
merged AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY paper_id ORDER BY is_bronze DESC, batch_id DESC, version_no DESC, row_no DESC
    ) = 1
),
-- Feed records with the reason for their rejection, each run being one batch.
checked AS (
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY run_no, id, fault ORDER BY record_no) > 1
        THEN 'duplicate_in_batch'
    END) AS rejection_reason
    FROM feed
),
-- Each followed phrase with its mark and the date of its latest run.
phrases AS (
    SELECT phrase, make_timestamp(epoch_us(max(logical_date))) AS last_run, coalesce(
        try_strptime(upper(min(last_submitted_date)), '%Y-%m-%dT%H:%M:%SZ'), TIMESTAMP '2024-01-01'
    ) AS mark
    FROM ingest_runs LEFT JOIN stored_marks USING (phrase)
    GROUP BY phrase
),
feed_mentions AS (
    SELECT * FROM feed JOIN phrases
    ON list_bool_or([contains(lower(text), lower(phrase)) FOR text IN texts])
),
-- One row per stored paper and author.
signatures AS (
    SELECT paper_id, author, min(place) AS place, count(*) OVER (PARTITION BY paper_id) AS team_size
    FROM (
        SELECT paper_id, unnest(authors) AS author, generate_subscripts(authors, 1) AS place
        FROM stored_papers
    )
    WHERE regexp_matches(author, '[^\t-\r\x1c-\x1f\x85\pZ]')
    GROUP BY paper_id, author
)
