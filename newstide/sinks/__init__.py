"""Writers for published results and incrementally updated tables."""
