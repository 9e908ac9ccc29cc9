"""DataFrame operators for cleaning, encoding, aggregation, profiling and evaluation.

The operators are independent of the loan schema. Lending rules are defined as data in ``riskframe.plans``.
"""
