"""Sources and sinks: the raw event log, catalogue deliveries and the stored tables."""
