"""Source schemas and readers, and table sinks."""
