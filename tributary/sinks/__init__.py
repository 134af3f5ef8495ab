"""Writers: text, JSON, CSV, Parquet, Avro, partitioned lakes and JDBC tables."""
