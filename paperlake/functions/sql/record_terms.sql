-- Columns that say what the seven fields of a record mean. Times are UTC without a zone.
CASE
    WHEN regexp_full_match(
        published, '\d{4}-\d\d?-(\d\d?| \d)[Tt]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d[Zz]'
    ) AND NOT starts_with(published, '0000')
    THEN try_strptime(upper(replace(published, ' ', '')), '%Y-%m-%dT%H:%M:%SZ')
END AS published_ts,
left(published_ts::VARCHAR, 7) AS year_month,
regexp_replace(regexp_extract(id, '(?s)/abs/(.*)', 1), 'v\d+$', '') AS named_paper,
CASE
    WHEN named_paper <> '' THEN ('0' || regexp_extract(id, 'v(\d+)$', 1))::BIGINT ELSE 0
END AS version_no,
coalesce(regexp_matches(id, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS has_id,
coalesce(regexp_matches(title, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS has_title,
coalesce(regexp_matches(published, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS has_published,
coalesce(regexp_matches(primary_category, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS has_category,
concat_ws(
    ',',
    CASE WHEN NOT has_id THEN 'id' END,
    CASE WHEN NOT has_title THEN 'title' END,
    CASE WHEN coalesce(len(authors), 0) = 0 THEN 'authors' END,
    CASE WHEN NOT has_published THEN 'published' END
) AS missing,
CASE
    WHEN missing <> '' THEN 'missing_fields:' || missing
    WHEN published_ts IS NULL THEN 'invalid_published_date'
END AS fault,
coalesce(array_to_string(authors, ', '), '') AS authors_str,
coalesce(array_to_string(categories, ', '), '') AS categories_str,
list_concat([title, summary], coalesce(authors, []), coalesce(categories, [])) AS texts
