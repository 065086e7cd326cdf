WITH usable AS (
    SELECT * FROM (
        SELECT DISTINCT upper(trim(emp_id, ' ')) AS employee_id, upper(trim(pos_id, ' ')) AS position_id, upper(trim(dept_code, ' ')) AS department_id,
               start_dt AS first_day, CASE WHEN coalesce(end_dt, '') = '' THEN DATE '9999-12-31'
                   WHEN regexp_full_match(end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_dt, '%Y-%m-%d')::DATE END AS last_day
        FROM hr_allocations
    ) WHERE position_id IS NOT NULL AND employee_id IS NOT NULL AND last_day >= first_day
),
engaged AS (
    SELECT DISTINCT upper(trim(contractor_id, ' ')) AS contractor_id, upper(trim(position_id, ' ')) AS position_id, lower(trim(rate_type, ' ')) AS rate_type,
           unnest(generate_series(start_date, least(CASE WHEN coalesce(end_date, '') = '' THEN DATE '9999-12-31'
               WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END,
               DATE '2026-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM contractor_tracking
    WHERE position_id IS NOT NULL AND start_date IS NOT NULL AND nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') = (
        SELECT max(nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '')) FROM contractor_tracking)
),
exposed AS (
    SELECT DISTINCT u.department_id, e.* FROM engaged e JOIN usable u ON u.position_id = e.position_id AND e.day BETWEEN u.first_day AND u.last_day
)
SELECT department_id, rate_type, count(DISTINCT contractor_id) AS contractors, count(*) AS engagement_days
FROM exposed GROUP BY department_id, rate_type
