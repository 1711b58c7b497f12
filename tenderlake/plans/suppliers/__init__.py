"""Supplier behaviour: features, segmentation into profiles and benchmarks."""
