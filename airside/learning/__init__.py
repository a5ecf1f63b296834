"""Models trained on historical flights: risk scores, estimates, forecasts and change points."""
