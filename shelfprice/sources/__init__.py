"""Sources and sinks: table readers, landed payloads and the listing/insight store."""
