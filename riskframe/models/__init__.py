"""Credit default models: preprocessing, training, tuning, scoring, explanation, recalibration and storage."""
