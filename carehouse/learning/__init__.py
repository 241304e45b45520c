"""Models that train on rows before a cutoff date and score the remaining rows."""
