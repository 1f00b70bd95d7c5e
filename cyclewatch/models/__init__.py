"""Models trained on historical data and on analyst verdicts and notes."""
