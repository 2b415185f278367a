-- Merge recurring scans by finding name after keeping the first row per finding.
WITH k AS (
  SELECT * FROM (
    SELECT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip, port, cve,
           scan_file, line_no, lower(protocol) AS proto,
           row_number() OVER (PARTITION BY plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), port, cve
                              ORDER BY scan_file, line_no, lower(protocol)) AS rn
    FROM scan_rows) WHERE rn = 1),
pairs AS (SELECT plugin_name, ip, proto, port, min((scan_file, line_no)) AS o FROM k GROUP BY ALL),
hosts AS (
  SELECT plugin_name, ip, min(o) AS o,
         coalesce(ip, '') || ' (' || string_agg(coalesce(proto, '') || '/' || coalesce(CAST(port AS VARCHAR), ''), ', ' ORDER BY o) || ')' AS line
  FROM pairs GROUP BY plugin_name, ip),
names AS (
  SELECT plugin_name, string_agg(coalesce(ip, ''), ', ' ORDER BY o) AS hosts, string_agg(line, chr(10) ORDER BY o) AS affected_modules
  FROM hosts GROUP BY ALL),
cv AS (
  SELECT plugin_name, string_agg(cve, ', ' ORDER BY o) AS cves
  FROM (SELECT plugin_name, cve, min((scan_file, line_no)) AS o FROM k WHERE cve IS NOT NULL GROUP BY ALL) GROUP BY ALL),
tot AS (SELECT plugin_name, min((scan_file, line_no)) AS o, count(*) AS row_count FROM k GROUP BY ALL)
SELECT names.plugin_name, hosts, coalesce(cves, '') AS cves, affected_modules, tot.o[1] AS first_file, row_count
FROM names JOIN tot USING (plugin_name) LEFT JOIN cv USING (plugin_name)
