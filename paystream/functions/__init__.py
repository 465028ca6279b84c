"""Column-level helpers: numbers, time, keys, binary framing and codecs."""
