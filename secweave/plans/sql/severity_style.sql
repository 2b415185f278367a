-- Display label and colour of each distinct web report severity.
WITH w AS ({{web_report_items}}), s AS (SELECT DISTINCT severity FROM w)
SELECT severity, upper(substr(severity, 1, 1)) || lower(substr(severity, 2)) AS label,
       CAST(CASE severity WHEN 'Critical' THEN 255 WHEN 'High' THEN 255 WHEN 'Medium' THEN 255 WHEN 'Low' THEN 46
            WHEN 'Information' THEN 2 END AS INTEGER) AS red,
       CAST(CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 102 WHEN 'Medium' THEN 192 WHEN 'Low' THEN 177
            WHEN 'Information' THEN 112 END AS INTEGER) AS green,
       CAST(CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 0 WHEN 'Medium' THEN 0 WHEN 'Low' THEN 53
            WHEN 'Information' THEN 192 END AS INTEGER) AS blue
FROM s
