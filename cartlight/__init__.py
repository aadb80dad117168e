"""E-commerce behaviour analytics on PySpark, from raw event files to features and purchase scores."""

__version__ = "0.1.0"
