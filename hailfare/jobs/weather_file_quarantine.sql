SELECT file_name, reason, length(body) AS body_length FROM checked_files WHERE reason IS NOT NULL
