"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators read only their documented columns and ignore all others, regardless of name. Empty input produces
empty output. Nothing else in the library depends on this package.
"""
