"""End-to-end jobs.  Each job reads the raw tables from a base folder, runs one
declarative plan and returns the result DataFrame; jobs that maintain tables write
them under the session's shared folder (``spark.checkpoint.dir``) or under a path
given by the caller."""
