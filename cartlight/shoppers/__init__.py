"""Shopper analytics: segments, journeys, retention, households, look-alikes and recommendations."""
