"""Sources and sinks: raw extracts, CSV extracts and file-system helpers."""
