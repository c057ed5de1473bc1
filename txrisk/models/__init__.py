"""MLlib model training and the frozen model format used for deployment and explanation."""
