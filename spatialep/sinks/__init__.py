"""Writers: exports, staged chunks, snapshots and upserts."""
