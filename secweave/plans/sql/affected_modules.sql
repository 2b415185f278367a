-- Per name, one sorted line per host with its sorted protocol/port pairs.
WITH r AS (SELECT DISTINCT plugin_name, regexp_replace(ip_address, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ip,
                  port, lower(protocol) AS proto FROM scan_rows),
h AS (SELECT plugin_name, ip,
             coalesce(ip, '') || ' (' || string_agg(coalesce(proto, '') || '/' || coalesce(CAST(port AS VARCHAR), ''), ', '
                                          ORDER BY port NULLS LAST, proto NULLS LAST) || ')' AS line
      FROM r GROUP BY plugin_name, ip)
SELECT plugin_name, string_agg(line, chr(10) ORDER BY ip NULLS LAST) AS modules, count(*) AS hosts FROM h GROUP BY ALL
