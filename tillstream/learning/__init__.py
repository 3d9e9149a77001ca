"""Models trained on sales and fraud review labels."""
