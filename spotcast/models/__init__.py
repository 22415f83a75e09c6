"""Price models, with their tuning, evaluation and storage."""
