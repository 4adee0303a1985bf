"""Storage layer: partitioned tables, views, table maintenance and external warehouses."""
