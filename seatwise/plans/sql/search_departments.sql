SELECT department_id, department_name, division, is_active FROM departments
WHERE is_active AND (coalesce(contains(department_id, 'Op'), false) OR coalesce(contains(department_name, 'Op'), false))
