WITH usable AS (
    SELECT * FROM (
        SELECT DISTINCT upper(trim(emp_id, ' ')) AS employee_id, upper(trim(pos_id, ' ')) AS position_id, upper(trim(dept_code, ' ')) AS department_id,
               start_dt AS first_day, CASE WHEN coalesce(end_dt, '') = '' THEN DATE '9999-12-31'
                   WHEN regexp_full_match(end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_dt, '%Y-%m-%d')::DATE END AS last_day
        FROM hr_allocations
    ) WHERE position_id IS NOT NULL AND employee_id IS NOT NULL AND last_day >= first_day
),
-- The days on which a person's seats can change, and the seats held then and the day before.
days AS (
    SELECT employee_id, first_day AS day FROM usable
    UNION SELECT employee_id, last_day + 1 FROM usable WHERE last_day < DATE '9999-12-31'
),
sets AS (
    SELECT d.employee_id, d.day,
           list_sort(coalesce(list(DISTINCT u.position_id) FILTER (WHERE d.day BETWEEN u.first_day AND u.last_day), [])) AS now,
           list_sort(coalesce(list(DISTINCT u.position_id) FILTER (WHERE d.day - 1 BETWEEN u.first_day AND u.last_day), [])) AS before
    FROM days d JOIN usable u USING (employee_id) GROUP BY ALL
)
SELECT employee_id, day AS effective_date,
       CASE WHEN before = [] THEN 'NEW_HIRE' WHEN now = [] THEN 'EXIT' ELSE 'TRANSITION' END AS change_type_sk,
       list_filter(now, lambda x: NOT list_contains(before, x)) AS positions_gained,
       list_filter(before, lambda x: NOT list_contains(now, x)) AS positions_left
FROM sets WHERE now <> before
