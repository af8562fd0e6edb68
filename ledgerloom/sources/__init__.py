"""Source data readers and table storage for any Hadoop-compatible file system."""
