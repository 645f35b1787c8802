"""Retail analytics on Spark: staging, star schema, reports and data tests.

The package turns the raw landing tables of an online shop (orders, order
lines, products, promotions, users, addresses, clickstream events and a budget
sheet) into a typed staging layer, a star schema that is maintained
incrementally, a set of sales, customer, inventory and promotion reports, and
data-quality checks.  Everything is expressed with Spark DataFrames and
built-in functions so Catalyst can prune, push down and plan the work.
"""

__all__ = ["jobs"]
