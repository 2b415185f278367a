-- Per capture and label, each counter minus the previous sample's.
WITH samples AS (
WITH u AS (SELECT capture_id, line_no, min(line) AS line FROM cpu_lines GROUP BY ALL),
st AS (
  SELECT capture_id, min(try_strptime(line, '%Y.%m.%d-%H.%M.%S')) AS started_at FROM u
  WHERE line_no = 3 AND regexp_full_match(line, '\d{4}\.\d{2}\.\d{2}-\d{2}\.\d{2}\.\d{2}') GROUP BY ALL),
b AS (
  SELECT capture_id, line_no, string_split(line, ' ') AS t FROM u
  WHERE line_no > 4 AND regexp_full_match(line, '[^ ]+( -?[0-9]{1,18}){10} [^ ]+( -?[0-9]{1,18}){10}')),
s AS (
  SELECT capture_id, line_no, t[1] AS label, t[2:11] AS c FROM b
  UNION ALL SELECT capture_id, line_no, t[12], t[13:22] FROM b)
SELECT s.capture_id, line_no, label, st.started_at,
  CAST(c[1] AS BIGINT) AS "user", CAST(c[2] AS BIGINT) AS nice, CAST(c[3] AS BIGINT) AS system, CAST(c[4] AS BIGINT) AS idle,
  CAST(c[5] AS BIGINT) AS iowait, CAST(c[6] AS BIGINT) AS irq, CAST(c[7] AS BIGINT) AS softirq, CAST(c[8] AS BIGINT) AS steal,
  CAST(c[9] AS BIGINT) AS guest, CAST(c[10] AS BIGINT) AS guest_nice
FROM s LEFT JOIN st USING (capture_id)
)
SELECT capture_id, label, line_no,
  "user" - lag("user") OVER w AS d_user,
  nice - lag(nice) OVER w AS d_nice,
  system - lag(system) OVER w AS d_system,
  idle - lag(idle) OVER w AS d_idle,
  iowait - lag(iowait) OVER w AS d_iowait,
  irq - lag(irq) OVER w AS d_irq,
  softirq - lag(softirq) OVER w AS d_softirq,
  steal - lag(steal) OVER w AS d_steal,
  guest - lag(guest) OVER w AS d_guest,
  guest_nice - lag(guest_nice) OVER w AS d_guest_nice
FROM samples WINDOW w AS (PARTITION BY capture_id, label ORDER BY line_no)
