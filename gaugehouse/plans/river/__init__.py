"""River analyses: floods, flow statistics, response to rain and sensor checks."""
