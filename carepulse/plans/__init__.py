"""The hospital pipeline: cleaning, master table, summaries and queries."""
