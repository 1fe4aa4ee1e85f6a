"""Complete jobs over a data folder, each returning one result DataFrame."""
