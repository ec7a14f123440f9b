"""Scans and sinks: input tables, response classification, dated snapshots and the zone catalog."""
