"""Feed monitoring models trained on booked history: segments, failure risk, forecasts, anomalies and rule mining."""
