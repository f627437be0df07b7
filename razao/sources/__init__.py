"""Statement readers: manifest, CSV lines, spreadsheet cells, PDF text, OFX, files on disk."""
