"""Models trained on news records: forecasting, clustering, subjects and topic embeddings."""
