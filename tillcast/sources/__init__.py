"""Table loading, files, JDBC and message codecs."""
