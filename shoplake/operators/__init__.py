"""Operators the plans compose: latest-row reduction, incremental loads, graphs."""
