SELECT change_type, count(*) AS row_count
FROM change_requests
WHERE change_type IS NULL OR change_type NOT IN (SELECT change_type_sk FROM change_types)
GROUP BY change_type
