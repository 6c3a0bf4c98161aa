"""Sources and sinks: input tables, landing-zone JSON and persisted tables."""
