"""Models trained on order history. Orders at or after a cutoff are excluded from training."""
