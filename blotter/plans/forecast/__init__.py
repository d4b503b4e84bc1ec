"""Weather-based crime forecasting and backtesting."""
