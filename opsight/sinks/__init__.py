"""Writers for batch results and stream micro-batches."""
