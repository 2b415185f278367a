-- One record per compliance control.
SELECT ref, title, affected_product AS affected, severity, category AS rating, 'Pass/Fail/NA' AS status,
  coalesce(description, '') || chr(10) || coalesce(impact, '') AS description, recommendation AS remediation
FROM compliance_items
