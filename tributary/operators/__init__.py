"""DataFrame-to-DataFrame operators; each works on a batch or a streaming DataFrame."""
