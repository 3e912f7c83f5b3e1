"""orderhouse: a Spark warehouse and analytics suite for marketplace order exports.

Raw exports (orders, items, payments, customers, sellers, products, category
translations and zip coordinates) are read as text, typed into five dimensions
and two facts, audited, and analysed with DataFrame jobs that scale with the
cluster.
"""

__version__ = "0.1.0"
