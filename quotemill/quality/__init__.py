"""Data quality checks: model assertions, user-defined rules, and feed and history audits."""
