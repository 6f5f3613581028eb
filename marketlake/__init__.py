"""Marketplace warehouse on Spark.

Loads raw marketplace extracts (categories, sellers, customers, location
samples, products, orders, order items, payments and reviews), cleans and
validates them, enforces key and reference rules, lays the tables out for fast
reads and answers reports over them.  Every job is a Spark DataFrame plan.
"""

__all__ = ["model"]
