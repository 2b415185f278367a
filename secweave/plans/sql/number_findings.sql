-- Report reference of each consolidated finding: REF- and its rank with at least two digits.
WITH p AS ({{plugin_scan_report}})
SELECT scan_file, plugin_name, family, description, 'REF-' || printf('%02d', rank) AS ref
FROM p
