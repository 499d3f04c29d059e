"""The booking warehouse: star schema, integrity constraints, SQL reports, summaries and updates."""
