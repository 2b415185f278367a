-- One ranked row per (export file, title) and distinct descriptive combination.
WITH r AS (
  SELECT scan_file, line_no, plugin_name, family, description, solution, see_also, cvss3_base_score, plugin_text, port,
         regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip, lower(protocol) AS proto
  FROM scan_rows),
e AS (SELECT *, coalesce(ip, '') || ':' || coalesce(CAST(port AS VARCHAR), '') || ' (' || coalesce(proto, '') || ')' AS ep FROM r),
g AS (
  SELECT scan_file, plugin_name,
         CAST(coalesce(max(cvss3_base_score), 0) AS DECIMAL(3,1)) AS score,
         count(DISTINCT ip) AS host_count,
         string_agg(ep || chr(10) || coalesce(plugin_text, ''), chr(10) || chr(10) ORDER BY line_no) AS evidence
  FROM e GROUP BY scan_file, plugin_name),
ips AS (
  SELECT scan_file, plugin_name, string_agg(ip, ', ' ORDER BY f) AS ips
  FROM (SELECT scan_file, plugin_name, ip, min(line_no) AS f FROM e WHERE ip IS NOT NULL GROUP BY ALL) GROUP BY ALL),
eps AS (
  SELECT scan_file, plugin_name, string_agg(ep, ', ' ORDER BY f) AS endpoints
  FROM (SELECT scan_file, plugin_name, ep, min(line_no) AS f FROM e GROUP BY ALL) GROUP BY ALL),
v AS (SELECT DISTINCT scan_file, plugin_name, family, description, solution, see_also FROM r)
SELECT v.scan_file, v.plugin_name, v.family, v.description, v.solution, v.see_also, g.score,
       CASE WHEN g.score >= 9 THEN 'Critical' WHEN g.score >= 7 THEN 'High' WHEN g.score >= 4 THEN 'Medium'
            WHEN g.score >= 0.1 THEN 'Low' ELSE 'Information' END AS severity,
       coalesce(ips.ips, '') AS ips, eps.endpoints, g.evidence, g.host_count,
       CAST(row_number() OVER (PARTITION BY v.scan_file ORDER BY g.score DESC, v.family, v.plugin_name, v.description,
                          v.solution, v.see_also) AS INTEGER) AS rank
FROM v JOIN g USING (scan_file, plugin_name) LEFT JOIN ips USING (scan_file, plugin_name) JOIN eps USING (scan_file, plugin_name)
