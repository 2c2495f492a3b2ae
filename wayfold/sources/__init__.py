"""Reading and writing trajectory data: stored records, JSON bodies, datasets, export."""
