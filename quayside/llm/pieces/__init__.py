"""SentencePiece encoding and decoding, with the encoding lattice built from DataFrame operations."""
