"""Query plan helpers shared by the operators: reliable checkpoints, and skew-tolerant joins and windows."""
