"""NumPy kernels for the text operators. Spark distributes the work, and each kernel call processes one bounded batch."""
