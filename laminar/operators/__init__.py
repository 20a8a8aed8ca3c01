"""DataFrame-to-DataFrame building blocks. None of them writes; writes live in ``laminar.plans``."""
