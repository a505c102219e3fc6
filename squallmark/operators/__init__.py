"""DataFrame transformations that do not read or write tables.

The top-level modules provide skew-resistant building blocks for data with hot keys. The
subpackages contain the business logic.
"""
