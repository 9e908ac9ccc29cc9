"""Gradient-boosted trees with a leaf limit, L1/L2 regularisation, subsampling and learned missing-value directions.

MLlib's ``GBTClassifier`` has none of the first three and rejects missing values. The algorithm is histogram-based
second-order boosting (Chen and Guestrin 2016), with one Spark job per tree level for any number of models.
"""

from riskframe.ml.boosting.training import BoostedTrees, fit_seeds

__all__ = ["BoostedTrees", "fit_seeds"]
