"""Column expressions and aggregate statistics: stages, metrics, correlation, ROC-AUC."""
