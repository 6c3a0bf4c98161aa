"""Season outcome forecasting: title odds and related forecasts from standings and fixture goal rates."""
