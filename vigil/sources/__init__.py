"""Sources and sinks: inputs, result tables, rule tables and catalog discovery."""
