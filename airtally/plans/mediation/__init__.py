"""Usage ingestion: decoding and publishing messages, and cleaning the file feed."""
