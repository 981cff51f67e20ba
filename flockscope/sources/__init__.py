"""Reading and writing: raw delimited lines, key-tab-value text, catalog tables."""
