-- Per export and host: distinct findings per severity, worst score, distinct ports.
WITH r AS (SELECT *, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip FROM scan_rows)
SELECT scan_file, ip AS ip_address,
  count(DISTINCT CASE WHEN severity = 'Critical' THEN plugin_id END) AS critical,
  count(DISTINCT CASE WHEN severity = 'High' THEN plugin_id END) AS high,
  count(DISTINCT CASE WHEN severity = 'Medium' THEN plugin_id END) AS medium,
  count(DISTINCT CASE WHEN severity = 'Low' THEN plugin_id END) AS low,
  count(DISTINCT CASE WHEN severity = 'Info' THEN plugin_id END) AS info,
  max(cvss3_base_score) AS worst, count(DISTINCT port) AS ports
FROM r GROUP BY ALL
