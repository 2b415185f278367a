-- Web findings whose reported flag is not exactly 'y'.
SELECT report_file, line_no, issue_name, reported FROM web_findings WHERE reported IS DISTINCT FROM 'y'
