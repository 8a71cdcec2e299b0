"""Daily index jobs: load the store, publish reports and query the index."""
