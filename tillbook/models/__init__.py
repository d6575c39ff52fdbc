"""Models trained on transactions from the serving table."""
