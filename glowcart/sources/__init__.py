"""Sources and sinks: topics, the raw zone, the log store and warehouse tables."""
