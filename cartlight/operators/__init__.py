"""Skew-resistant DataFrame operators that Spark lacks; no single task processes a whole hot key."""
