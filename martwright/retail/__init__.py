"""An online retailer's data warehouse, built with the library.

Each job takes a SparkSession and the directory of raw tables, and returns its result as a
DataFrame. Jobs that write tables also take a ``target``: a warehouse location or a
``Warehouse``. If it is omitted, they write to a new directory in the shared scratch space.
"""
