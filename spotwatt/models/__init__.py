"""Price model features, MLlib training, and the registry of runs and model versions."""
