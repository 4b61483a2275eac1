SELECT record_no, missing AS missing_fields,
    len(regexp_extract_all(missing, '[a-z]+'))::INTEGER AS missing_count
FROM feed
