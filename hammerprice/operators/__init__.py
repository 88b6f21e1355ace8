"""DataFrame -> DataFrame steps.  Column names are parameters where a step is
useful on any listing-like table."""
