"""DataFrame transformations that write nothing to storage except checkpoints."""
