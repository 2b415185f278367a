-- Report text per scan row.
WITH r AS (SELECT *, coalesce(regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') || ':' ||
                  coalesce(CAST(port AS VARCHAR), '') || ' (' || coalesce(lower(protocol), '') || ')' AS ep FROM scan_rows)
SELECT scan_file, line_no, ep AS endpoint, ep || chr(10) || coalesce(plugin_text, '') AS evidence,
       coalesce(solution, '') || chr(10) || 'Ref: ' || coalesce(see_also, '') AS remediation,
       coalesce(plugin_name, '') || chr(10) || coalesce(description, '') AS narrative,
       CAST(coalesce(cvss3_base_score, 0) AS DECIMAL(3,1)) AS score
FROM r
