"""Table storage: Parquet directories on a shared file system, registered in the Spark catalog."""
