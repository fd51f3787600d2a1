"""Training, storage and registration of recommender models."""
