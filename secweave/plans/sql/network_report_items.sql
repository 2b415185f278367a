-- Report record per consolidated finding; long host lists point to the evidence page.
WITH p AS ({{plugin_scan_report}})
SELECT scan_file, 'REF-' || printf('%02d', rank) AS ref, plugin_name AS title,
       printf('%.1f', CAST(score AS DOUBLE)) || ' ' || severity AS rating,
       CASE WHEN host_count <= 16 THEN ips ELSE 'Multiple Affected Hosts (Refer to output page)' END AS affected,
       ips AS all_hosts, evidence AS output, description,
       CASE WHEN coalesce(see_also, '') = '' THEN coalesce(solution, '')
            ELSE coalesce(solution, '') || chr(10) || 'Ref: ' || see_also END AS remediation
FROM p
