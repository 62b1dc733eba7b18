"""Market basket analysis. Results are exact and include orders of every size."""
