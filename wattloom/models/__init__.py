"""Models of substation output: random forests, linear baselines and clustering."""
