"""Column expressions: cohorts, buckets, growth, parsing and text helpers."""
