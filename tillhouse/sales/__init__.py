"""Sales and market analytics. All figures are net and include returns, fees and duplicate lines."""
