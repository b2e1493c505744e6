"""Readers for operational data: raw extracts, stored snapshots, databases, text exports and streaming feeds."""
