"""Revenue, doctor and patient analytics over the star schema and the operational tables."""
