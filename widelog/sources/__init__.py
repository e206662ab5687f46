"""Readers with explicit schemas, and the stored range-scannable log table."""
