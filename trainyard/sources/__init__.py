"""Sources and sinks: tables, SQL queries, example files, CSV shards and stored results."""
