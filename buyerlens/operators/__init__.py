"""DataFrame transformations: cleaning, encoding, clustering, naming and reports."""
