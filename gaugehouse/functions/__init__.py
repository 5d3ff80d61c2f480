"""Column expressions that use only built-in functions and never trigger a shuffle."""
