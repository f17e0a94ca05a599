"""Writers for JDBC tables, Spark catalog tables and Parquet folders."""
