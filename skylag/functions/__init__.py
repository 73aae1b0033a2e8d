"""Column expressions: delay text, carrier codes, calendar fields, hash buckets."""
