"""Readers for landed and raw sources with explicit schemas, and writers for tables and reports."""
