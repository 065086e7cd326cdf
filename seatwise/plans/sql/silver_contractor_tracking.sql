WITH contractor_drop AS (
    SELECT * FROM contractor_tracking
    WHERE nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') = (SELECT max(nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '')) FROM contractor_tracking)
)
SELECT contractor_id AS employee_id, contractor_name AS employee_name, position_id, start_date AS assignment_start,
       end_date AS assignment_end, 'CONTRACTOR' AS employee_type
FROM contractor_drop
