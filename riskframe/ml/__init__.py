"""Models as ``pyspark.ml`` stages that can be chained in a ``Pipeline``, saved and reloaded.

Training data stays on the executors. Only fixed-size aggregates, such as histograms and weights, are collected.
"""
