"""Rain analyses: totals, events, storms, ground wetness and maps."""
