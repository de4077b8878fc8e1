"""Sources and sinks: topics, raw text files and catalog tables."""
