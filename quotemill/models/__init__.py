"""Warehouse layers implemented as DataFrame transformations. This package performs no I/O."""
