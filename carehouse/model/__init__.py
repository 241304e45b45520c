"""Schema definitions for the operational, staging and warehouse tables."""
