"""Reading and writing the shop tables as Parquet."""
