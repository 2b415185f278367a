-- Global report order of the kept findings.
WITH k AS (
  SELECT * FROM (
    SELECT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip_address, port, cve,
           row_number() OVER (PARTITION BY plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), port, cve
                              ORDER BY scan_file, line_no) AS rn
    FROM scan_rows) WHERE rn = 1)
SELECT plugin_name, ip_address, port, cve,
       row_number() OVER (ORDER BY plugin_name NULLS LAST, ip_address NULLS LAST, port NULLS LAST, cve NULLS LAST) AS pos
FROM k
