"""Models fitted to the vectors: daily shapes, bias correction, hash tuning and forecasting."""
