SELECT file_name, checked_files.seen_at, status,
    count(*) FILTER (valid) AS valid_entries, count(*) FILTER (NOT valid) AS rejected_entries
FROM checked_files LEFT JOIN parsed_entries USING (file_name, seen_at)
GROUP BY ALL
