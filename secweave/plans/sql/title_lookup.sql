-- Each title with every distinct test id found with it.
SELECT DISTINCT plugin_name, CAST(plugin_id AS VARCHAR) AS test_id
FROM scan_rows
WHERE plugin_id IS NOT NULL AND plugin_name IS NOT NULL AND scan_file IS NOT NULL
