"""Generic DataFrame operators; none of them names an auction column."""
