"""Reading and writing: raw tables, the bronze folder, silver/gold partitions, the catalog."""
