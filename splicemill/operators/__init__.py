"""DataFrame-to-DataFrame transformations that neither handle paths nor write outputs."""
