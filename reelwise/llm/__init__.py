"""Text corpus preparation for language model training: filtering, deduplication, redaction and packing.

The rest of reelwise does not depend on this package.
"""
