SELECT archive, member, line_no, regexp_replace(member, '\.json$', '') AS signal, ts_ns, payload FROM (
  SELECT *, list_min(list_transform(regexp_extract_all(payload, '"(startTimeUnixNano|endTimeUnixNano|timeUnixNano|observedTimeUnixNano)"\s*:\s*"(\d+)"', 2),
                                    lambda x: TRY_CAST(x AS BIGINT))) AS ts_ns
  FROM otlp_payloads WHERE member IN ('traces.json', 'logs.json', 'metrics.json') AND NOT regexp_full_match(payload, '\s*'))
WHERE ts_ns IS NOT NULL
