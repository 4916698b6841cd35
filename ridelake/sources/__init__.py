"""Sources and sinks: tables, message streams, feed archives, listings."""
