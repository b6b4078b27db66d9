"""DataFrame-to-DataFrame transformations that write no data other than checkpoints."""
