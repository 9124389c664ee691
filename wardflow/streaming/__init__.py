"""Structured Streaming jobs over the service and audit logs."""
