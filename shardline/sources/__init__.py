"""Sources and sinks: corpus trees, file listings and tar archives."""
