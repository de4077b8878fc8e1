"""Column expressions for payloads, event times and event types."""
