"""Model training: boosted trees, cross-validation, blending and co-occurrence topics."""
