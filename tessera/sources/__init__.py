"""Reading tables and files, versioned and bucketed table storage, the model store, merges and ingest."""
