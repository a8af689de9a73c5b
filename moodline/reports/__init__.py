"""Reports on corpora, scored messages, snapshots and shards. Each takes and returns DataFrames."""
