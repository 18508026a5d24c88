"""Sources and sinks: the order extract, stage tables, audit logs and dashboard exports."""
