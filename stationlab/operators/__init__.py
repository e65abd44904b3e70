"""DataFrame-to-DataFrame operators; each takes its columns and bounds as arguments."""
