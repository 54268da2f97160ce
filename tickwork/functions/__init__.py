"""Column expressions and the Arrow wire codecs run inside executor tasks."""
