"""End-to-end jobs (preparation, features, forecast, backtest) and one function per named result."""
