"""I/O for input tables, export formats, temporary storage, resumable stages and updatable tables."""
