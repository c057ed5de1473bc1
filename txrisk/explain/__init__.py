"""Global and per-transaction explanations of a frozen model's scores."""
