"""Exploratory analysis of the event log: volumes, funnels, rankings, data quality and estimates."""
