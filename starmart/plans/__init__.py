"""The mart's layers, its load, and reports over the finished star."""
