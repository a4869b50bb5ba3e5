"""Models of demand, order size and weather.

Each is fitted from aggregates that Spark computes over all rows, and applied as column expressions.
"""
