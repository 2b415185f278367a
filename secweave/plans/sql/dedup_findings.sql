-- First row per (name, trimmed address, port, CVE) over all exports in (file, line) order.
SELECT plugin_name, ip_address, port, cve, scan_file, line_no, protocol FROM (
  SELECT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip_address, port, cve,
         scan_file, line_no, lower(protocol) AS protocol,
         row_number() OVER (PARTITION BY plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), port, cve
                            ORDER BY scan_file, line_no, lower(protocol)) AS rn
  FROM scan_rows) WHERE rn = 1
