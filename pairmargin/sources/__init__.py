"""Sources and sinks for input tables, text exports, synthetic data, models and stored results."""
