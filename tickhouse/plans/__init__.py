"""Jobs over a folder of tables: batch queries and streaming runs."""
