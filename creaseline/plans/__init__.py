"""Jobs that build, load, refresh and test a persisted warehouse."""
