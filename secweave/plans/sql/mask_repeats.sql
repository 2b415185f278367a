-- Host shown on the first row of each (name, host) only.
SELECT scan_file, line_no,
  CASE WHEN row_number() OVER (PARTITION BY plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
       ORDER BY port NULLS LAST, cve NULLS LAST, scan_file NULLS LAST, line_no NULLS LAST) = 1
       THEN regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') END AS host_shown
FROM scan_rows
