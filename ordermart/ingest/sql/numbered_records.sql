SELECT *, row_number() OVER (PARTITION BY load_number, table_name ORDER BY file_name, record_number, record_id) AS n
FROM parsed_records
QUALIFY count(reason) OVER (PARTITION BY load_number, table_name) = 0
