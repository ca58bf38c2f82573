"""Data sources and sinks: files, stored tables, databases, the search service and the chat service."""
