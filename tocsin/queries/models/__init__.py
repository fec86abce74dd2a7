"""Models trained on the first weeks of the archives and evaluated on the last."""

# 2024-03-25 00:00 local time. Default cutoff (exclusive) for training data.
TRAINING_END = 1_711_296_000
