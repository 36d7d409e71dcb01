"""Reading and writing telemetry: OTLP payloads, access logs, signal tables, legacy stores."""
