"""Sources and sinks: the HTTP API and the files the jobs read and write."""
