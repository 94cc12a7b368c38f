"""Graph data sources and result sinks."""
