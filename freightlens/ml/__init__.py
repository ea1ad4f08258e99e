"""Training, tuning, scoring and clustering on top of MLlib."""

SEED = 42
