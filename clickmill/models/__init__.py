"""Models for conversion prediction, missing value imputation, traffic forecasting and visitor segmentation."""
