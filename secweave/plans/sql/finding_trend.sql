-- Per finding key: first and last export by time, number of exports and rows.
WITH r AS (SELECT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip_address, port, cve, scan_file, exported_at
           FROM scan_rows JOIN scan_exports USING (scan_file))
SELECT plugin_name, ip_address, port, cve, first(scan_file ORDER BY exported_at, scan_file) AS first_file,
       first(scan_file ORDER BY exported_at DESC, scan_file DESC) AS last_file, count(DISTINCT scan_file) AS exports, count(*) AS rows
FROM r GROUP BY plugin_name, ip_address, port, cve
