WITH s AS (SELECT row_number() OVER () AS rid, ServiceName, Events FROM otel_traces),
e AS (SELECT rid, ServiceName, unnest(Events) AS ev FROM s),
x AS (SELECT rid, ServiceName, ev.Attributes['exception.type'] AS exception_type, ev."Timestamp" AS ts FROM e WHERE ev.Name = 'exception')
SELECT ServiceName, exception_type, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT rid) AS BIGINT) AS spans,
       make_timestamp(epoch_us(max(ts))) AS last_seen
FROM x GROUP BY 1, 2
