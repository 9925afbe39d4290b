"""DataFrame operators for type conversion, spatial search and merging."""
