"""Statistical models for time series and files: decomposition, forecasting, similarity and change rates."""
