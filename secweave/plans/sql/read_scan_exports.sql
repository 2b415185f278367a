-- Clean, typed scan findings (bad rows are quarantined elsewhere).
WITH r AS (SELECT *, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS host, lower(protocol) AS proto FROM scan_rows)
SELECT scan_file AS source, line_no AS seq, plugin_id AS test_id, plugin_name AS title, family, severity, risk_factor,
       CAST(cvss3_base_score AS DECIMAL(3,1)) AS score, cvss3_vector AS vector, cve, host, port, proto AS protocol,
       plugin_text AS evidence, synopsis, description, solution, see_also
FROM r
WHERE coalesce(plugin_name, '') <> '' AND coalesce(host, '') <> '' AND port BETWEEN 0 AND 65535
  AND proto IN ('tcp', 'udp', 'icmp')
