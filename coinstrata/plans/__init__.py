"""Batch jobs that write the warehouse layers.

Each job takes a ``Warehouse`` and its input. A corresponding named query runs the job on a
directory of input tables in a scratch warehouse and returns the stored output.
"""
