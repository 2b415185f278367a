-- Per rule title and account over distinct rows: rows, failing resources, regions, severities.
WITH c AS (
  SELECT DISTINCT regexp_replace(rule_title, '^.*\[New\] ', '') AS rule_title, description, implication, recommendation,
    "references", account, severity, status, region, resource_type, resource, resource_name, account_gid, notes, scoring
  FROM cloud_checks)
SELECT rule_title, account, count(*) AS rows,
  count(DISTINCT CASE WHEN status = 'FAIL' THEN {'r': region, 's': resource} END) AS failing,
  array_to_string(list_sort(list_distinct(list(region))), ', ') AS regions,
  array_to_string(list_sort(list_distinct(list(severity))), ', ') AS severities
FROM c GROUP BY ALL
