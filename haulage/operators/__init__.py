"""DataFrame-to-DataFrame operators; each accepts batch and streaming input."""
