"""Reports on logged model runs: validation curves, feature importances and tuning trials."""
