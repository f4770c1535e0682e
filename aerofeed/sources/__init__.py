"""Sources and sinks: the message topic, the paged API and the stored table."""
