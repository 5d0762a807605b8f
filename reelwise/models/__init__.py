"""Rating prediction and recommendation models."""
