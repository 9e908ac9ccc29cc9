"""Model training, prediction and hyperparameter tuning on the loan tables.

The ``run_*`` functions are end-to-end jobs that read from an input folder and write to an output folder.
"""
