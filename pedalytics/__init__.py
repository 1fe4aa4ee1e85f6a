"""Spark jobs for cycling-count and road-accident analytics.

Sub-packages: ``sources`` (readers, writers, snapshots), ``functions`` (column expressions),
``operators`` (DataFrame-to-DataFrame transformations), ``plans`` (complete jobs over a data
folder) and ``streaming`` (incremental jobs over arriving facts).
"""
