"""Sources and sinks: the readings archive, landed feed pages, CSV snapshots, upload records."""
