"""Domain-independent DataFrame operators, built to tolerate skewed keys."""
