"""Monthly time series, seasonal decomposition, forecasts, and the late-report classifier."""
