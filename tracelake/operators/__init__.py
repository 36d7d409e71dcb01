"""DataFrame operators: chart aggregation, ranking, sketches, discovery, traces, metrics, timelines."""
