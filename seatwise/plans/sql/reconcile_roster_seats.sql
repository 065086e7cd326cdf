WITH usable AS (
    SELECT * FROM (
        SELECT DISTINCT upper(trim(emp_id, ' ')) AS employee_id, upper(trim(pos_id, ' ')) AS position_id, upper(trim(dept_code, ' ')) AS department_id,
               start_dt AS first_day, CASE WHEN coalesce(end_dt, '') = '' THEN DATE '9999-12-31'
                   WHEN regexp_full_match(end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_dt, '%Y-%m-%d')::DATE END AS last_day
        FROM hr_allocations
    ) WHERE position_id IS NOT NULL AND employee_id IS NOT NULL AND last_day >= first_day
),
stamped AS (SELECT *, nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') AS stamp FROM erp_roster),
newest AS (SELECT max(stamp) AS stamp, strptime(max(stamp), '%Y%m%d')::DATE AS on_date FROM stamped),
listed AS (
    SELECT DISTINCT upper(trim(employee_id, ' ')) AS employee_id, upper(trim(position_id, ' ')) AS position_id FROM stamped JOIN newest USING (stamp)
    WHERE position_id IS NOT NULL AND NOT coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(termination_date, '%Y-%m-%d')::DATE END < on_date, false)
),
held AS (SELECT DISTINCT employee_id, position_id FROM usable, newest WHERE on_date BETWEEN first_day AND last_day),
lists AS (
    SELECT employee_id, coalesce(l.seats, []) AS roster_positions, coalesce(h.seats, []) AS allocated_positions
    FROM (SELECT employee_id, list_sort(list(position_id)) AS seats FROM listed GROUP BY 1) l
    FULL JOIN (SELECT employee_id, list_sort(list(position_id)) AS seats FROM held GROUP BY 1) h USING (employee_id)
)
SELECT *, CASE WHEN roster_positions = allocated_positions THEN 'match' WHEN allocated_positions = [] THEN 'roster_only'
               WHEN roster_positions = [] THEN 'allocation_only' WHEN list_has_any(roster_positions, allocated_positions) THEN 'partial'
               ELSE 'different' END AS status
FROM lists WHERE employee_id IS NOT NULL
