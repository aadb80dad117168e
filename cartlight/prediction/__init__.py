"""Seven-day purchase prediction: labelling, random forest training, evaluation and ranking."""
