"""DataFrame-to-DataFrame transformations. None of them takes a storage path."""
