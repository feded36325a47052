"""Statistical models fitted to the history and the quote feed."""
