SELECT file_no, file_name,
    first_value(file_no) OVER copies AS original_file_no,
    first_value(file_name) OVER copies AS original_file_name,
    (epoch_us(landed_at) - first_value(epoch_us(landed_at)) OVER copies) // 1000000
        AS seconds_later,
    strlen(body) AS size_bytes
FROM bronze_files
WINDOW copies AS (PARTITION BY body ORDER BY landed_at, file_no)
QUALIFY row_number() OVER copies > 1
