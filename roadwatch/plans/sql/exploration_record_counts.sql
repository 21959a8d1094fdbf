SELECT (SELECT count(*) FROM cleaned) AS total_records, (SELECT count(*) FROM explored) AS filtered_records
