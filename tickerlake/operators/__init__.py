"""DataFrame → DataFrame building blocks: trailing windows and store reductions."""
