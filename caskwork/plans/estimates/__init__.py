"""Fast approximations from sketches and samples whose size is independent of group size."""
