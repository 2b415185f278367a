-- One row per rule group and account id: sorted regions and per-region blocks of the whole group.
WITH c AS (
  SELECT regexp_replace(coalesce(rule_title, ''), '^.*\[New\] ', '') AS rule_title, coalesce(description, '') AS description,
    coalesce(implication, '') AS implication, coalesce(recommendation, '') AS recommendation, coalesce("references", '') AS "references",
    coalesce(account, '') AS account, coalesce(severity, '') AS severity, coalesce(status, '') AS status, coalesce(region, '') AS region,
    coalesce(resource_type, '') AS resource_type, coalesce(resource, '') AS resource, coalesce(resource_name, '') AS resource_name,
    coalesce(account_gid, '') AS account_gid, coalesce(notes, '') AS notes, coalesce(scoring, '') AS scoring
  FROM cloud_checks),
r AS (
  SELECT rule_title, description, implication, recommendation, "references", account, severity, status, scoring, resource_type,
    region,
    region || chr(10) || array_to_string(list_sort(list_distinct(list(resource))), chr(10)) AS rb,
    region || chr(10) || array_to_string(list_sort(list_distinct(list(resource_name))), chr(10)) AS nb,
    region || chr(10) || array_to_string(list_sort(list_distinct(list(notes))), chr(10)) AS tb
  FROM c GROUP BY rule_title, description, implication, recommendation, "references", account, severity, status, scoring,
    resource_type, region),
g AS (
  SELECT DISTINCT rule_title, description, implication, recommendation, "references", account, severity, status, scoring,
    resource_type, account_gid
  FROM c)
SELECT rule_title, description, implication, recommendation, "references", account, severity, status, scoring, resource_type,
  account_gid, string_agg(region, chr(10) ORDER BY region) AS regions, string_agg(rb, chr(10) ORDER BY region) AS resource_blocks,
  string_agg(nb, chr(10) ORDER BY region) AS name_blocks, string_agg(tb, chr(10) ORDER BY region) AS note_blocks
FROM r JOIN g USING (rule_title, description, implication, recommendation, "references", account, severity, status, scoring,
  resource_type)
GROUP BY ALL
