"""Data sources and sinks: schemas, inputs, the output store and scratch space."""
