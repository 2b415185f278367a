-- Per rule group and region: sorted distinct resources, names and notes headed by the region.
WITH c AS (
  SELECT regexp_replace(coalesce(rule_title, ''), '^.*\[New\] ', '') AS rule_title, coalesce(description, '') AS description,
    coalesce(implication, '') AS implication, coalesce(recommendation, '') AS recommendation, coalesce("references", '') AS "references",
    coalesce(account, '') AS account, coalesce(severity, '') AS severity, coalesce(status, '') AS status, coalesce(region, '') AS region,
    coalesce(resource_type, '') AS resource_type, coalesce(resource, '') AS resource, coalesce(resource_name, '') AS resource_name,
    coalesce(account_gid, '') AS account_gid, coalesce(notes, '') AS notes, coalesce(scoring, '') AS scoring
  FROM cloud_checks)
SELECT rule_title, account, account_gid, severity, status, resource_type, description, implication, recommendation, "references",
  scoring, region,
  region || chr(10) || array_to_string(list_sort(list_distinct(list(resource))), chr(10)) AS resources,
  region || chr(10) || array_to_string(list_sort(list_distinct(list(resource_name))), chr(10)) AS names,
  region || chr(10) || array_to_string(list_sort(list_distinct(list(notes))), chr(10)) AS notes,
  count(*) AS n
FROM c GROUP BY rule_title, account, account_gid, severity, status, resource_type, description, implication, recommendation,
  "references", scoring, region
