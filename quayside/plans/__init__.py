"""DataFrame transformations for cleaning and reporting.

Most are lazy. Those that reuse an aggregate, or choose a strategy based on its size, checkpoint it.
"""
