"""Data quality audits for rows that the loads drop, fail to reject or double-count."""
