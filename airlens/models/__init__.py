"""Models trained on the stored history: location profiles clustered with
k-means, next-day level forecasts and per-sensor anomaly scores."""
