"""Training, selection, evaluation and scoring for the propensity model."""
