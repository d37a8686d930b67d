"""The jobs, from raw inputs to warehouse, model, recommendations and feed."""
