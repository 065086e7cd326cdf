WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
routed AS (
    SELECT path, inbox, name, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'erp_roster' WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'contractor_tracking' WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN 'excel_cross_reference' WHEN regexp_matches(name, '^CR-.*\.csv$') THEN 'change_requests' WHEN regexp_matches(name, '^ENT-.*\.csv$') THEN 'entity_requests' END AS target, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d')::DATE END AS drop_date, modification_time, length, header
    FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM listing)
),
xr_files AS (SELECT max(strftime(drop_date, '%Y%m%d')) AS newest FROM routed WHERE target = 'excel_cross_reference' AND length > 0),
xr AS (
    SELECT upper(trim(position_id, ' ')) AS position_id,
           nullif(trim(position_title, ' '), '') AS t, nullif(trim(department_id, ' '), '') AS d, nullif(trim(cost_center, ' '), '') AS c,
           {'f': source_file, 's': sheet_name, 'r': row_number} AS o
    FROM excel_cross_reference
    WHERE regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1) = (SELECT newest FROM xr_files)
),
overrides AS (
    SELECT position_id, arg_max(t, o) FILTER (WHERE t IS NOT NULL) AS position_title,
           arg_max(d, o) FILTER (WHERE d IS NOT NULL) AS department_id, arg_max(c, o) FILTER (WHERE c IS NOT NULL) AS cost_center
    FROM xr GROUP BY position_id
    HAVING count(t) + count(d) + count(c) > 0
)
SELECT * FROM overrides
