-- Whole-row distinct of the report columns with copy counts.
SELECT plugin_id, plugin_name, family, cvss3_base_score, ip_address, port, protocol, plugin_text, count(*) AS copies
FROM scan_rows GROUP BY ALL
