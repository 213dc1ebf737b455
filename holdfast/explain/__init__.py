"""Model explainability: feature importances and per-row contributions."""
