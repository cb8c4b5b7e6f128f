"""Jobs: the dataset registry, layer-to-layer loads and the reports built on them."""
