-- Contents list of each web report: one line per record in reference order.
WITH w AS ({{web_report_items}})
SELECT report_file,
       string_agg(coalesce(ref, '') || ' | ' || coalesce(title, '') || ' | ' || coalesce(severity, '') || ' | '
                  || coalesce(printf('%.1f', CAST(score AS DOUBLE)), '') || ' | ' || coalesce(category, ''),
                  chr(10) ORDER BY CAST(regexp_extract(ref, '(\d+)$', 1) AS BIGINT)) AS contents,
       count(*) AS items
FROM w GROUP BY report_file
