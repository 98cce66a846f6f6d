"""Sources and sinks: the raw catalogue, tab-separated dumps, stage tables, CSV exports."""
