"""Tables that are updated incrementally from scheduled batches or a stream."""
