"""File-based streaming loads that resume from a checkpoint."""
