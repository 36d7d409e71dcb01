WITH p AS (
  SELECT file, line_no, json_extract_string(line, '$.time_local') AS tl
  FROM access_lines
  WHERE NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'),
a AS (
  SELECT file, line_no, epoch_ns(try_strptime(tl, '%d/%b/%Y:%H:%M:%S %z')) AS ts_ns
  FROM p
  WHERE regexp_full_match(tl, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')),
r AS (
  SELECT *, row_number() OVER (ORDER BY ts_ns, file, line_no) - 1 AS seq FROM a WHERE ts_ns IS NOT NULL)
SELECT file, line_no, ts_ns, seq, seq // 50 AS batch_no,
       first_value(ts_ns) OVER (PARTITION BY seq // 50 ORDER BY seq) AS batch_ts_ns
FROM r
