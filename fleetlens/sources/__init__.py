"""Schema definitions and stores for documents, models, scores and alerts."""
