"""Generic, domain-independent DataFrame operators. All are skew-safe: none routes a hot key through a single task."""
