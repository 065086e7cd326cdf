WITH contractor_drop AS (
    SELECT * FROM contractor_tracking
    WHERE nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') = (SELECT max(nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '')) FROM contractor_tracking)
)
SELECT upper(trim(contractor_id, ' ')) AS employee_id, CASE WHEN trim(contractor_name, ' ') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(contractor_name, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END AS employee_name,
       upper(trim(position_id, ' ')) AS position_id, start_date AS assignment_start, end_date AS assignment_end,
       rate_type AS employee_type, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
FROM contractor_drop
