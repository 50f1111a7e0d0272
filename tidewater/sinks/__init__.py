"""Writers: bucketed text archives, Kafka topics, JDBC tables and the console."""
