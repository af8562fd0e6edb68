"""Models trained on the star schema. Features are Spark aggregates, and training is distributed."""
