"""DataFrame transforms. Inputs and parameters are passed as arguments, with no dependency on storage paths."""
