"""DataFrame -> DataFrame operators over readings, feed archives and pushed feeds."""
