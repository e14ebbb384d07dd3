"""Account analytics: fetched profiles, owned repositories and relationships between accounts."""
