"""Reports on snapshot history, venue trades and user portfolios."""
