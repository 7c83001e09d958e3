"""Input readers, sinks and table storage."""
