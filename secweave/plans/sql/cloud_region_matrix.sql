-- Failing cloud rules per account and region, each counted once under its highest severity.
WITH f AS (
  SELECT coalesce(account, '') AS account, coalesce(region, '') AS region,
         string_split(coalesce(rule_title, ''), '[New] ')[-1] AS rule_title,
         CASE coalesce(severity, '') WHEN 'Critical' THEN 5 WHEN 'High' THEN 4 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 2
              WHEN 'Informational' THEN 1 ELSE 0 END AS sev
  FROM cloud_checks
  WHERE status = 'FAIL'),
r AS (SELECT account, region, rule_title, max(sev) AS sev, count(*) AS n FROM f GROUP BY ALL)
SELECT account, region, count(*) AS failing_rules, sum(n) AS failing_rows,
       count(*) FILTER (WHERE sev = 5) AS critical, count(*) FILTER (WHERE sev = 4) AS high,
       count(*) FILTER (WHERE sev = 3) AS medium, count(*) FILTER (WHERE sev = 2) AS low,
       count(*) FILTER (WHERE sev = 1) AS informational, count(*) FILTER (WHERE sev = 0) AS other
FROM r GROUP BY ALL
