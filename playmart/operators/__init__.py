"""Generic DataFrame operators, independent of the music domain."""
