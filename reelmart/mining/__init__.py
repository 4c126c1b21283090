"""Data mining for marketing and planning: network analysis, market basket analysis, segmentation and forecasting."""
