-- UI check and flagged command evidence rows per control.
SELECT ref, 'ui' AS kind, ui_check AS text FROM compliance_items
WHERE regexp_replace(coalesce(ui_check, ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
UNION ALL
SELECT ref, 'cmd', command FROM compliance_items WHERE cmd_flag = 'Y' AND command IS NOT NULL
