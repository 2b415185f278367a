-- Last recorded address per listed host name.
WITH h AS (SELECT line_id, regexp_replace(hostname, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS hostname FROM host_inventory),
d AS (SELECT hostname, arg_max(address, (seq, record_id)) AS address FROM dns_records GROUP BY hostname)
SELECT line_id, h.hostname, coalesce(d.address, '') AS address FROM h LEFT JOIN d USING (hostname) WHERE h.hostname <> ''
