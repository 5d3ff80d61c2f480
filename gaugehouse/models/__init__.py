"""Modelling jobs for gauge readings: curve fitting, forecasting, classification and clustering."""
