"""DataFrame operators keyed by channel: series layout, cleaning, profiles, features, anomalies,
forecasts, alert rules, rate limits and fan-policy backtests."""
