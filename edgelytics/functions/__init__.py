"""Column helpers for delimited fields, ordered rule lists, and the window
and pane arithmetic shared by the windowed reports."""
