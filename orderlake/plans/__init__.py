"""Jobs that chain sources, operators and sinks, and their table-level entry points."""
