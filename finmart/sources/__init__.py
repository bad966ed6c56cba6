"""Sources and sinks: source tables, the landing area and history-table loads."""
