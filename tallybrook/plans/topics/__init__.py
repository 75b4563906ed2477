"""Topic decoding, encoding and offset tracking."""
