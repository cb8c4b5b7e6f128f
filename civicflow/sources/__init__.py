"""Sources and sinks: table reads, CSV and JSON-lines landing, manifests, exports."""
