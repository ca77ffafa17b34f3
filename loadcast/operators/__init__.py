"""DataFrame operators: cleaning, hourly series, fills, diagnostics, forecasts and evaluation."""
