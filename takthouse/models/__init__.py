"""Machine learning on plant data: batch features, the defect-rate model and sensor forecasts."""
