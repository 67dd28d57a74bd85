"""DataFrame-to-DataFrame steps. Each one is lazy and leaves planning to Catalyst."""
