"""Jobs that run as Spark applications of their own."""
