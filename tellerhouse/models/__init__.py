"""Models trained on the transaction fact table."""
