"""NumPy routines that run inside tasks, each on a batch of bounded size."""
