"""Predictive models: category and strength imputation, store segmentation, sales forecasts and drawdown risk."""
