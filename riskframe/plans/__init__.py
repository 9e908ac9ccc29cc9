"""Spark jobs for the lending pipeline. A job named after its output takes ``(spark, folder)`` and returns a DataFrame.

Jobs that can be expressed in SQL have a reference ``.sql`` file of the same name next to them (see ``definitions``).
"""
