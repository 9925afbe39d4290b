"""Reports on payloads, records, layers and past loads. None of them modifies a layer."""
