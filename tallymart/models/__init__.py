"""Models for imputation and forecasting. Feature engineering and training run on Spark."""
