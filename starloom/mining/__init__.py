"""Star schema mining: entity resolution, basket analysis, segmentation, recommendations, imputation and forecasting."""
