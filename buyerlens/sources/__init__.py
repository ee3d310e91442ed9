"""Read feeds and write results on any Hadoop-compatible file system."""
