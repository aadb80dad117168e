"""Product catalogue analytics: attributes, price history, category rollups and product affinity."""
