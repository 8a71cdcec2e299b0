"""Point-in-time and restated histories of universe lists, share counts, symbols and prices."""
