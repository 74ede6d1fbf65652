"""Table readers, file decoders and snapshot storage."""
