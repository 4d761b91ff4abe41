"""Generic DataFrame operators that handle old and new sides but contain no settlement logic."""
