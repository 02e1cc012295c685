"""Column functions: decoders and the default decoding codebook."""
