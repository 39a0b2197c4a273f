"""Lookups, summaries and behavioural analyses over the star schema and the clickstream."""
