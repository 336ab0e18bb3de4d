"""Text corpus preparation for language model training: archives, cleaning, deduplication, mixing and packing.

Nothing else in takthouse depends on this package.
"""
