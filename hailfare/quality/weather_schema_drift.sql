WITH RECURSIVE members AS (
    SELECT file_name, fetched_at, member.key AS json_path, member.type AS kind, member.value
    FROM parsed_files, json_each(doc) member
    UNION ALL
    SELECT file_name, fetched_at,
        json_path || CASE kind WHEN 'ARRAY' THEN '[]' ELSE '.' || member.key END,
        member.type, member.value
    FROM members, json_each(members.value) member WHERE kind IN ('ARRAY', 'OBJECT')
)
SELECT json_path,
    CASE WHEN kind LIKE '%BIGINT' THEN 'integer' WHEN kind = 'DOUBLE' THEN 'decimal'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(DISTINCT file_name) AS file_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY 1, 2
