"""ML models on sales data: segmentation, forecasting, repurchase, recommendations and ratings."""
