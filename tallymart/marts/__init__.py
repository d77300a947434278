"""Order, line item, customer, product and seller marts.

The standard marts are the tables produced by the daily run. Their ``strict`` variants retain orders with a
missing customer, item or payment, and attribute revenue to the product that generated it.
"""
