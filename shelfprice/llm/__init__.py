"""Operations on text corpora: filtering, deduplication, redaction, packing and sharding."""
