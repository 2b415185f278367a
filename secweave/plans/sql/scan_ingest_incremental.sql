-- Final state of the deduplicated findings table: first arrival, last host end, arrivals per key.
WITH r AS (SELECT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip_address, port,
                  lower(protocol) AS protocol, cve, scan_file, line_no, host_end FROM scan_rows)
SELECT plugin_name, ip_address, port, protocol, cve, min((scan_file, line_no))[1] AS first_file,
       min((scan_file, line_no))[2] AS first_line, max(host_end) AS last_seen, count(*) AS seen_count
FROM r GROUP BY plugin_name, ip_address, port, protocol, cve
