"""Table and topic sources and sinks."""
