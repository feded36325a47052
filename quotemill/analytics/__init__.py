"""Market-wide, per-asset and intraday reports."""
