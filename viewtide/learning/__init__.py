"""Models trained on archived data, each with an evaluation metric."""
