"""Warehouse layers and the transformations between them: staging, cleaning, dimensions and facts."""
