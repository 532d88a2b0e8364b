"""DataFrame transformations. They write no data other than checkpoints."""
