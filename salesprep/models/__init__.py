"""Statistical models for estimating values that rules cannot repair."""
