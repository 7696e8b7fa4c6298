"""DataFrame transformations. They may checkpoint, but publishing output is left to ``plans``."""
