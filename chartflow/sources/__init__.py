"""Reading and writing the tables of each zone."""
