"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Any key may be heavily skewed. Operators therefore pre-aggregate before shuffling, use window functions only on
partitions of bounded size, and broadcast a join side only after measuring its size.
"""
