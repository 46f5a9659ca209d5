"""Complete jobs over a folder of tables: each function takes a Spark session and the folder, and returns a DataFrame."""
