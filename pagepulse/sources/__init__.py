"""Data sources and sinks: feeds, message logs and table stores."""
