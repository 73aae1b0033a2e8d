"""Readers with declared schemas, and sinks that write and publish results."""
