"""Models trained on the logs, with holdout sets so that their output can be evaluated."""
