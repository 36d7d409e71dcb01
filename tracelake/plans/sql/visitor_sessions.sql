WITH requests AS (SELECT LogAttributes['remote_addr'] AS remote_addr, LogAttributes['http_user_agent'] AS http_user_agent,
                         Timestamp AS t, coalesce(LogAttributes['status'], '') AS status
                  FROM otel_logs WHERE ServiceName = 'nginx-demo'),
starts AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY remote_addr, http_user_agent ORDER BY t)
                              > INTERVAL 30 MINUTE, false) AS begins FROM requests),
visits AS (SELECT *, sum(begins::INT) OVER (PARTITION BY remote_addr, http_user_agent ORDER BY t) AS visit FROM starts)
SELECT remote_addr, http_user_agent, min(t) AS session_start, max(t) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status[1] IN ('4', '5')) AS error_requests
FROM visits GROUP BY remote_addr, http_user_agent, visit
