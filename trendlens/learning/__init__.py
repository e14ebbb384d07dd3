"""Machine learning models for imputation, prediction and clustering of repository records."""
