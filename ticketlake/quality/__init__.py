"""Data quality checks that return violations, and check suites that report failure counts."""
