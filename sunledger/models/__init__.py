"""Per-plant and fleet-wide models trained on the readings."""
