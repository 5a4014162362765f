"""Column, feature and model presets for the two example use cases: taxi tips and birth weights."""
