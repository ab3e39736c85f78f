"""Batch DataFrame transformations.

Tables may be heavily skewed toward a single customer, window, track or duplicated row. Operators
therefore reduce rows with map-side aggregation before they join, sort or use a window function.
"""
