-- Issue group per distinct name: first keyword contained, ignoring case.
SELECT plugin_name,
  CASE WHEN contains(lower(plugin_name), 'dns server') THEN 'DNS server'
       WHEN contains(lower(plugin_name), 'sql server') THEN 'sql server'
       WHEN contains(lower(plugin_name), 'php vulnerability') THEN 'PHP Vulnerability'
       WHEN contains(lower(plugin_name), 'terminal services') THEN 'Terminal Services/Remote Desktop'
       WHEN contains(lower(plugin_name), 'remote desktop') THEN 'Terminal Services/Remote Desktop'
       WHEN contains(lower(plugin_name), 'apache httpd') THEN 'Apache HTTPD'
       WHEN contains(lower(plugin_name), 'default or guessable snmp community names') THEN 'Default or Guessable SNMP community names'
       WHEN contains(lower(plugin_name), 'ftp access with') THEN 'FTP access with'
       WHEN contains(lower(plugin_name), 'openssl') THEN 'openssl'
       WHEN contains(lower(plugin_name), 'ntp') THEN 'ntp'
       WHEN contains(lower(plugin_name), 'smb') THEN 'smb'
       WHEN contains(lower(plugin_name), 'tls/ssl') THEN 'TLS/SSL' END AS group_label
FROM (SELECT DISTINCT plugin_name FROM scan_rows)
