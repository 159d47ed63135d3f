"""Reports on runs, schemas, shards and deliveries, implemented as DataFrame transformations."""
