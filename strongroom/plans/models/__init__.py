"""Models trained on warehouse data, and monitoring of their inputs and scores."""
