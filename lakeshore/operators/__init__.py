"""DataFrame -> DataFrame transforms. Nothing here reads or writes storage."""
