"""Low-cost approximate aggregations with documented error bounds, computed from sketches."""
