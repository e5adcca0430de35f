"""Sources and sinks: table readers, the document import, the trip store and report store."""
