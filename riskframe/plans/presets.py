"""The lender's model hyperparameters and search spaces."""

from riskframe.ml.boosting import TreeSettings
from riskframe.tuning.space import Choice, Range

SEED = 42
MAX_ROUNDS = 10_000
EARLY_STOPPING_PATIENCE = 200
GRID_EARLY_STOPPING_PATIENCE = 100

# Tuned hyperparameters for the cross-validated model.
CROSS_VALIDATION_TREE_SETTINGS = TreeSettings(
    learning_rate=0.02,
    num_leaves=34,
    max_depth=8,
    colsample_bytree=0.9497036,
    subsample=0.8715623,
    reg_alpha=0.041545473,
    reg_lambda=0.0735294,
    min_split_gain=0.0222415,
    min_child_weight=39.3259775,
    min_data_in_leaf=20,
)

# Boosting rounds for the raw application model, roughly where the CV score peaks with the settings above.
APPLICATION_ROUNDS = 200

# Tuned hyperparameters, seeds and boosting rounds for the scoring ensemble.
ENSEMBLE_TREE_SETTINGS = TreeSettings(
    learning_rate=0.01,
    num_leaves=21,
    max_depth=8,
    colsample_bytree=0.609317,
    subsample=0.973193,
    reg_alpha=0.283623,
    reg_lambda=0.165442,
    min_split_gain=0.13419,
    min_child_weight=4.326922,
    min_data_in_leaf=375,
)
ENSEMBLE_SEEDS = (1, 42, 100, 1024, 2018)
ENSEMBLE_ROUNDS = 4600

# Parameter grid for grid search; the last axis varies fastest.
PARAM_GRID = {
    "num_leaves": Range(20, 149, points=130, whole=True),
    "learning_rate": Range(0.005, 0.5, points=1000, log=True),
    "subsample": Range(0.5, 1, points=100),
    "reg_alpha": Range(0, 1, points=50),
    "reg_lambda": Range(0, 1, points=50),
    "colsample_bytree": Range(0.5, 1, points=30),
    "min_split_gain": Range(0, 0.2, points=20),
    "min_child_weight": Range(0, 50, points=20),
    "min_data_in_leaf": Range(5, 495, points=99, whole=True),
}
TUNED_PARAMETERS = tuple(PARAM_GRID)

# Search space for the tree-structured Parzen estimator (TPE).
TPE_SPACE = {
    "boosting_type": Choice(("gbdt",)),
    "num_leaves": Range(20, 150, whole=True),
    "learning_rate": Range(0.01, 0.1, log=True),
    "subsample": Range(0.5, 1),
    "reg_alpha": Range(0, 1),
    "reg_lambda": Range(0, 1),
    "colsample_bytree": Range(0.6, 1),
    "min_split_gain": Range(0, 0.2),
    "min_child_weight": Range(0, 50),
    "min_data_in_leaf": Range(5, 500, whole=True),
}

# Parameter bounds and fixed max depth for the Gaussian process search.
GAUSSIAN_PROCESS_SPACE = {
    "num_leaves": Range(20, 150),
    "learning_rate": Range(0.01, 0.1),
    "subsample": Range(0.5, 1),
    "reg_alpha": Range(0, 1),
    "reg_lambda": Range(0, 1),
    "colsample_bytree": Range(0.6, 1),
    "min_split_gain": Range(0, 0.2),
    "min_child_weight": Range(0, 50),
    "min_data_in_leaf": Range(5, 500),
}
GAUSSIAN_PROCESS_TREE_SETTINGS = TreeSettings(max_depth=8)
