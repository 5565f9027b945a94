"""Feed sources: Parquet directories, Kafka, JDBC and replay of recorded feeds."""
