"""Reading export tables and landed files, archives, snapshot storage and JDBC."""
