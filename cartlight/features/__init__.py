"""User, product and user-product features, the feature store and feature summaries."""
