-- Issue group of each consolidated finding, the group's highest score and the group's rank in its export.
WITH p AS ({{plugin_scan_report}}),
c AS ({{categorize_findings}}),
l AS (SELECT p.*, coalesce(c.group_label, p.plugin_name) AS label FROM p LEFT JOIN c USING (plugin_name)),
g AS (SELECT scan_file, label, max(score) AS group_max FROM l GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY scan_file ORDER BY group_max DESC, label) AS INTEGER) AS group_no FROM g)
SELECT l.scan_file, l.plugin_name, l.family, l.description, l.label AS group_label, r.group_max, r.group_no
FROM l JOIN r USING (scan_file, label)
